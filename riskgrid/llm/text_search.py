"""Search for the best documents of many queries at once, with a trie of term vectors.

Of every document only the terms that some query asks for are kept, the most
frequent first. Sorted, these vectors form a trie: documents that begin with the
same terms share a path. Each subtree knows the highest count of every term and
the shortest length in it, and so the highest score that a query could find
there. The search goes down the trie, the most promising branch first, and
leaves out subtrees that can't improve on the best documents found so far.

Scores are whole numbers, so equal documents get equal scores everywhere.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskgrid.llm.decontamination import words
from riskgrid.llm.tables import map_texts, read, stored

BEST = 20
PASS_QUERIES = 10_000   # queries searched for in one pass over the documents
TREE_ENTRIES = 1 << 21  # terms of the documents in one trie: some tens of MB
PAGE = 64               # documents that are scored together at the end of a path


def score_terms(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score per unit of its weight; grows with ``tf`` and falls with ``m``."""
    return 1_000_000_000 * tf // (1000 * tf + 12 * m)


@dataclass
class Queries:
    """Queries as one ragged array of (term, weight); terms are numbered from the most frequent down."""
    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    n_terms: int

    def score(self, values: np.ndarray, which: np.ndarray) -> np.ndarray:
        """Scores of the queries ``which`` for rows of values per term: one row per row of ``values``."""
        sizes = (np.append(self.starts[1:], len(self.terms)) - self.starts)[which]
        begin = np.cumsum(sizes) - sizes
        at = np.repeat(self.starts[which] - begin, sizes) + np.arange(sizes.sum())
        return np.add.reduceat(values[:, self.terms[at]] * self.weights[at], begin, axis=1)


class Search:
    """The best documents of each query among those seen so far."""

    def __init__(self, queries: Queries, best: int):
        self.queries, self.best = queries, best
        self.scores = np.zeros((len(queries.starts), best), np.int64)
        self.ids = np.full((len(queries.starts), best), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, m: np.ndarray, sizes: np.ndarray, terms: np.ndarray, tf: np.ndarray) -> None:
        """Search documents given as ragged arrays of their terms, each sorted."""
        starts = np.cumsum(sizes) - sizes
        text = terms.astype(">u4").tobytes()        # sorts like the vectors themselves
        order = sorted(range(len(ids)), key=lambda i: text[4 * starts[i]:4 * (starts[i] + sizes[i])])
        order = np.array(order, np.int64)
        self.order_ids, self.m, self.sizes, self.starts = ids[order], m[order], sizes[order], starts[order]
        self.terms, self.tf = terms, tf
        self._descend(0, len(ids), 0, np.arange(len(self.scores)))

    def _entries(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Document, counted from ``low``, and place of all terms of the documents from ``low`` to ``high``."""
        sizes = self.sizes[low:high]
        row = np.repeat(np.arange(high - low), sizes)
        return row, np.arange(sizes.sum()) + np.repeat(self.starts[low:high] - (np.cumsum(sizes) - sizes), sizes)

    def _descend(self, low: int, high: int, depth: int, active: np.ndarray) -> None:
        """Search the subtree of the documents from ``low`` to ``high``, whose first ``depth`` terms are the same."""
        while high - low > PAGE:
            longer = self.sizes[low:high] > depth
            following = np.where(longer, self.terms[np.minimum(self.starts[low:high] + depth, len(self.terms) - 1)], -1)
            cuts = low + np.flatnonzero(following[1:] != following[:-1]) + 1
            if len(cuts) or not longer[0]:
                break
            depth += 1                              # all share the next term, too
        if high - low <= PAGE:
            return self._read(low, high, active)
        branches, first = [], low
        for cut in [*cuts.tolist(), high]:
            # Small branches side by side make one page.
            if branches and cut - branches[-1][0] <= PAGE:
                branches[-1] = branches[-1][0], cut, False
            else:
                branches.append((first, cut, bool(longer[first - low])))
            first = cut
        bounds = np.array([self._bound(a, b, active) for a, b, _ in branches])
        for i in np.argsort(-bounds.sum(1), kind="stable"):
            a, b, goes_on = branches[i]
            open_ = self._can_improve(bounds[i], self.order_ids[a:b].min(), active)
            if not open_.any():
                continue
            if goes_on:
                self._descend(a, b, depth + 1, active[open_])
            else:                                   # these vectors end here
                for at in range(a, b, PAGE):
                    self._read(at, min(at + PAGE, b), active[open_])

    def _bound(self, low: int, high: int, active: np.ndarray) -> np.ndarray:
        """The highest score that any document of the subtree could have, per query."""
        tf, (_, at) = np.zeros((1, self.queries.n_terms), np.int64), self._entries(low, high)
        np.maximum.at(tf[0], self.terms[at], self.tf[at])
        return self.queries.score(score_terms(tf, self.m[low:high].min()), active)[0]

    def _can_improve(self, score: np.ndarray, doc_id: np.ndarray, active: np.ndarray) -> np.ndarray:
        worst, last = self.scores[active, -1], self.ids[active, -1]
        return (score > worst) | ((score == worst) & (score > 0) & (doc_id < last))

    def _read(self, low: int, high: int, active: np.ndarray) -> None:
        """Score single documents and keep the best."""
        values, (row, at) = np.zeros((high - low, self.queries.n_terms), np.int64), self._entries(low, high)
        values[row, self.terms[at]] = score_terms(self.tf[at], self.m[low:high][row])
        scores, ids = self.queries.score(values, active).T, self.order_ids[low:high]
        better = self._can_improve(scores.T, ids[:, None], active).T
        some = better.any(1)
        if some.any():
            which = active[some]
            scores = np.concatenate([self.scores[which], np.where(better, scores, 0)[some]], 1)
            ids = np.concatenate([self.ids[which], np.broadcast_to(ids, (len(which), len(ids)))], 1)
            ids = np.where(scores > 0, ids, np.iinfo(np.int64).max)
            top = np.lexsort((ids, -scores), axis=1)[:, :self.best]
            self.scores[which], self.ids[which] = np.take_along_axis(scores, top, 1), np.take_along_axis(ids, top, 1)


def term_vectors(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms and how often it holds those of the vocabulary: doc_id, n, terms, tf."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(part):
        number, n, found, owner = shared.value, [], [], []
        for i, text in enumerate(part.column("text").to_pylist()):
            text = words(text)
            known = [t for t in map(number.get, text) if t is not None]
            n.append(len(text))
            found += known
            owner.append(len(known))
        owner = np.repeat(np.arange(len(n)), owner)
        key, tf = np.unique(owner * len(number) + np.array(found, np.int64), return_counts=True)
        ends = pa.array(np.searchsorted(key, np.arange(len(n) + 1) * len(number)), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(v, pa.int32())) for v in (key % max(1, len(number)), tf)]
        return [np.array(n, np.int64), *lists]

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return map_texts(rows, count, ["doc_id"], "n long, terms array<int>, tf array<int>")


def search_documents(documents: DataFrame, queries: DataFrame, best: int = BEST, pass_queries: int = PASS_QUERIES) -> DataFrame:
    """The ``best`` documents (doc_id, text) for each of the ``queries`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, for scores above 0. Terms
    are runs of letters, digits and characters beyond ASCII; A-Z are lower-cased.
    A term weighs more the fewer documents hold it, and counts as often as the
    query repeats it. Equal scores are ordered by doc_id. Null and empty texts
    hold no terms: such queries find nothing. Documents without a doc_id count in
    the statistics but aren't returned. A repeated document is found as often as
    it occurs; of queries that repeat id and text one is answered. Queries
    beyond ``pass_queries`` are searched for in several passes.
    """
    spark = documents.sparkSession
    kind = queries.schema["item_id"].dataType.simpleString()
    queries = queries.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null").distinct()
    passes, found = max(1, -(-queries.count() // pass_queries)), None
    for turn in range(passes):
        items = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn).collect()
        items = [(row["item_id"], text) for row in items if (text := words(row["text"]))]
        vocabulary = {t: i for i, t in enumerate(sorted({t for _, text in items for t in text}))}
        part = _search(documents, [text for _, text in items], vocabulary, best)
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], f"query int, item_id {kind}")
        part = part.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        found = part if found is None else found.unionByName(part)
    return found


def _search(documents: DataFrame, texts: list[list[bytes]], vocabulary: dict[bytes, int], best: int) -> DataFrame:
    vectors = stored(term_vectors(documents, vocabulary), "term_vectors")
    held, total = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(vocabulary), np.int64)        # one number per term of the queries
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[term] = n
    place = np.empty(len(df), np.int64)             # the most frequent term comes first
    place[np.argsort(-df, kind="stable")] = np.arange(len(df))
    weight = np.array([math.floor(1000 * math.log((2 * held + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    asked = [np.array([vocabulary[t] for t in text], np.int64) for text in texts]
    flat = np.concatenate([*asked, np.zeros(0, np.int64)])
    sizes = np.array([len(a) for a in asked], np.int64)
    shared = documents.sparkSession.sparkContext.broadcast(
        (Queries(np.cumsum(sizes) - sizes, place[flat], weight[flat], len(df)), place))

    def run(batches):
        queries, place = shared.value
        search, waiting, held_back = Search(queries, best), [], 0

        def flush():
            ids, n, sizes, terms, tf = (np.concatenate(x) for x in zip(*waiting))
            owner, terms = np.repeat(np.arange(len(ids)), sizes), place[terms]
            order = np.lexsort((terms, owner))
            search.add(ids, 75 + 25 * n * held // total, sizes, terms[order], tf[order].astype(np.int64))

        for batch in batches:
            lists = [batch.column(c) for c in ("terms", "tf")]
            waiting.append([*(batch.column(c).to_numpy() for c in ("doc_id", "n")), lists[0].value_lengths().to_numpy(),
                            *(x.flatten().to_numpy() for x in lists)])
            held_back += len(waiting[-1][3])
            if held_back >= TREE_ENTRIES:
                flush()
                waiting, held_back = [], 0
        if waiting and len(queries.starts):
            flush()
        query, at = np.nonzero(search.scores)
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(search.ids[query, at]),
                                          pa.array(search.scores[query, at])], ["query", "doc_id", "score"])

    rows = vectors.where("doc_id is not null and size(terms) > 0").select("doc_id", "n", "terms", "tf")
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (rows.mapInArrow(run, "query int, doc_id long, score long").withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= best))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that resemble each benchmark item most: item_id, rank, doc_id, score."""
    return search_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
