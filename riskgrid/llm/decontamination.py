"""Search for passages of benchmark texts in training documents.

Every run of ``WINDOW`` words of a benchmark item is a test string. All of them
are searched at once by the Wu-Manber method, on words: a table tells from the
last two words of the current position how far the search may jump; where it
may not, those two words select the few test strings that end so, and these
are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.llm.tables import map_texts, read, stored

WINDOW = 10
PASS_ITEMS = 20_000     # benchmark items searched for in one pass over the documents
# Words are runs of digits, a-z and characters beyond ASCII; A-Z are lower-cased.
FOLD = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
             for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    return text.translate(FOLD).split() if text else []


class Search:
    """Test strings of one length with their shift table and suffix buckets."""

    def __init__(self, length: int, windows: dict[tuple, set]):
        self.length, self.block = length, min(2, length)
        self.furthest = length - self.block + 1
        self.shift: dict = {}
        self.ending: dict = defaultdict(list)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                part = self._part(window, end)
                self.shift[part] = min(self.shift.get(part, self.furthest), length - end)
            self.ending[self._part(window, length)].append((list(window), items))

    def _part(self, text, end):
        return (text[end - 2], text[end - 1]) if self.block == 2 else text[end - 1]

    def find(self, text: list[bytes], hit: list[tuple[int, int]], found: set) -> None:
        """Add the spans of all occurrences in ``text`` to ``hit`` and their items to ``found``."""
        length, furthest, shift, end, n = self.length, self.furthest, self.shift, self.length, len(text)
        pairs = list(zip(text, text[1:])) if self.block == 2 else text
        back = self.block
        while end <= n:
            part = pairs[end - back]
            jump = shift.get(part, furthest)
            if jump:
                end += jump
                continue
            here = text[end - length:end]
            for window, items in self.ending[part]:
                if window == here:
                    hit.append((end - length, end))
                    found |= items
            end += 1


def searches(items: list[tuple], window: int) -> list[Search]:
    """One search per length of test string; short items are one test string as a whole."""
    by_length: dict = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        w = words(text)
        for at in range(max(1, len(w) - window + 1) if w else 0):
            part = tuple(w[at:at + window])
            by_length[len(part)][part].add(str(item_id))
    return [Search(length, windows) for length, windows in sorted(by_length.items())]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  pass_items: int = PASS_ITEMS) -> DataFrame:
    """Add what each ``text`` has in common with the ``benchmark`` (item_id, text).

    New columns: n_words; spans, the word positions [start, end) covered by
    occurrences, merged; items, the ids of the items they belong to, as sorted
    strings. Null and empty texts have no words. Benchmark rows without words
    match nothing; a null item_id counts as "None". Columns of the same names
    are replaced, all others pass through. A benchmark beyond ``pass_items`` is
    searched for in several passes, so what a task holds stays bounded.
    """
    spark = documents.sparkSession
    kept = [c for c in documents.columns if c not in ("n_words", "spans", "items")]
    found = documents.select(*kept, F.lit(None).cast("array<array<int>>").alias("spans"),
                             F.lit(None).cast("array<string>").alias("items"))
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    passes = max(1, -(-rows.count() // pass_items))
    for turn in range(passes):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn).toPandas()
        shared = spark.sparkContext.broadcast(searches(list(part.itertuples(index=False, name=None)), window))

        def search(part, shared=shared):
            spans, items, counts = [], [], []
            texts = part.column("text").cast(pa.binary()).to_pylist()
            for text, old, names in zip(texts, part.column("spans").to_pylist(), part.column("items").to_pylist()):
                text, hit, ids = words(text), [tuple(s) for s in old or []], set(names or [])
                for one in shared.value:
                    one.find(text, hit, ids)
                spans.append(merged(hit))
                items.append(sorted(ids))
                counts.append(len(text))
            return [pa.array(spans, pa.list_(pa.list_(pa.int32()))), pa.array(items, pa.list_(pa.string())),
                    pa.array(counts, pa.int64())]

        found = map_texts(found, search, kept, "spans array<array<int>>, items array<string>, n_words long")
        if turn + 1 < passes:
            found = stored(found, "searched_documents")
    return found


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how much of it stands in the benchmark, and in which items."""
    found = find_passages(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    n_hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s[1] - s[0])")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
