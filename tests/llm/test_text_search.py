"""Ranked search against scoring every document."""

import math
import re
from collections import Counter

import numpy as np

from riskgrid.llm import text_search

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return [w.translate(LOWER) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def by_hand(documents, queries, best):
    split = [(i, terms(t)) for i, t in documents]
    n, length = sum(1 for _, t in split if t), sum(len(t) for _, t in split)
    df, out = Counter(k for _, t in split for k in set(t)), []
    for item, text in set(queries):
        scores = []
        for doc_id, found in split:
            tf = Counter(found)
            m = 75 + 25 * len(found) * n // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 12 * m))
                        for t in terms(text) if t in tf)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=repr)


def test_search_with_odd_rows(table):
    rng = np.random.default_rng(3)
    word = lambda: "abcdefghijklmnop"[min(15, int(rng.exponential(3)))]
    documents = [(int(i), " ".join(word() for _ in range(rng.integers(1, 30)))) for i in rng.permutation(300)]
    documents += [(400 + i, "A-b, c_C") for i in range(40)] + [(7, "b"), (7, "b"), (None, "a b"), (501, None), (502, ""), (503, "..."),
                                                             (504, "É é ab9"), (505, "word " * 50_000 + "É")]
    queries = [(1, "a b c a"), (1, "a b c a"), (2, "o p"), (3, None), (4, ""), (5, "É AB9 none"), (None, "word"), (6, "b"), (7, "m n o")]
    rows = table(documents, "doc_id long, text string").selectExpr("*", "1 as n", "2 as terms")
    asked = table(queries, "item_id int, text string").selectExpr("*", "1 as doc_id", "2 as score")
    for passes in (text_search.PASS_QUERIES, 3):
        found = text_search.search_documents(rows, asked, 20, passes)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect()), key=repr) == by_hand(documents, [q for q in queries if q[1] is not None], 20)
    assert text_search.search_documents(rows.limit(0), asked).count() == 0
    assert text_search.search_documents(rows, asked.limit(0)).count() == 0


def test_most_of_the_trie_is_left_out(monkeypatch):
    rng = np.random.default_rng(4)
    tf = np.where(rng.random((5000, 40)) < 0.8 / np.arange(1, 41) ** 0.7, rng.integers(1, 4, (5000, 40)), 0)
    tf[:, 0] |= tf.sum(1) == 0
    row, term = np.nonzero(tf)
    m, ids = rng.integers(80, 140, 5000), rng.permutation(5000)
    asked = [np.array([3, 7, 3]), np.array([20, 1]), np.array([39])]
    sizes = np.array([len(a) for a in asked])
    weights = (np.arange(40) * 150 + 200).astype(np.int64)
    queries = text_search.Queries(np.cumsum(sizes) - sizes, np.concatenate(asked), weights[np.concatenate(asked)], 40)
    search, read = text_search.Search(queries, 5), []
    plain = text_search.Search._read
    monkeypatch.setattr(text_search.Search, "_read", lambda self, a, b, active: (read.append((b - a) * len(active)), plain(self, a, b, active)))
    for half in (slice(0, 2500), slice(2500, 5000)):        # what the first trie gave helps in the second
        inside = (row >= half.start) & (row < half.stop)
        search.add(ids[half], m[half], (tf[half] > 0).sum(1), term[inside], tf[row[inside], term[inside]])
    scores = text_search.score_terms(tf, m[:, None]) * (tf > 0) * weights
    for q, a in enumerate(asked):
        want = sorted(zip(-scores[:, a].sum(1), ids))[:5]
        assert [(-s, i) for s, i in zip(search.scores[q], search.ids[q])] == want
    assert sum(read) < 0.5 * 3 * 5000
