"""Near-duplicate searches against comparison of all pairs."""

import numpy as np

from riskgrid.llm import blocking, embeddings, simhash
from riskgrid.llm.components import connected_components


def components(n, links):
    label = list(range(n))
    for _ in range(n):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_connected_components(table):
    links = [(i, i + 1) for i in range(40) if i % 9] + [(3, 3), (None, 4), (60, 50), (50, 61)]
    out = dict(map(tuple, connected_components(table(links, "a long, b long")).collect()))
    want = components(62, [x for x in links if None not in x])
    assert out == {i: want[i] for x in links if None not in x and x[0] != x[1] for i in x}
    assert connected_components(table([], "a long, b long")).count() == 0


def test_fingerprint_groups_with_crowded_cells(table, monkeypatch):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 12, np.uint64)
    flips = [np.bitwise_xor.reduce(np.uint64(1) << rng.integers(0, 64, rng.integers(0, 4), np.uint64)) for _ in range(300)]
    prints = np.unique(np.array([base[i % 12] ^ f for i, f in enumerate(flips)] + [0, 7, 2**64 - 1], np.uint64))
    links = [(a, b) for a in range(len(prints)) for b in range(a) if np.bitwise_count(prints[a] ^ prints[b]) <= 3]
    want = components(len(prints), links)
    monkeypatch.setattr(blocking.dealt, "__defaults__", (5, 64))     # parts of five rows
    rows = table([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    got = dict(map(tuple, simhash.fingerprint_groups(rows).collect()))
    label = [got.get(int(p), int(p)) for p in prints.view(np.int64)]
    assert len({*zip(label, want)}) == len({*label}) == len({*want})


def test_odd_documents(table):
    rows = [(5, "a b c d"), (3, "A b  c\td"), (9, None), (8, " \n"), (None, "a b c d"), (7, "word " * 70000), (7, "word " * 70000)]
    out = simhash.near_duplicates(table(rows, "doc_id int, text string").selectExpr("*", "1 as component_id", "2 as fingerprint")).collect()
    ids = sorted((r["doc_id"] or 0, r["component_id"]) for r in out)
    assert ids == [(0, 3), (3, 3), (5, 3), (7, 7), (7, 7), (8, 8), (9, 8)]
    assert {r["fingerprint"] for r in out if r["doc_id"] in (8, 9)} == {"0" * 16}


def test_vectors_against_all_pairs(table, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((20, 32))
    x = np.concatenate([centres[rng.integers(0, 20, 200)] + 0.2 * rng.standard_normal((200, 32)), rng.standard_normal((100, 32))])
    x = np.concatenate([x, x[:30]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)]
    monkeypatch.setattr(blocking.dealt, "__defaults__", (6, 256))
    out = {r["vec_id"]: r for r in embeddings.near_duplicate_vectors(table(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(out) == len(rows) and all(out[1000 + i]["n_links"] == 0 and out[1000 + i]["kept"] for i in range(6))
    found = np.array([out[i]["n_links"] for i in range(len(x))])
    assert (found == near.sum(1)).all()


def test_no_link_is_lost_at_the_threshold(table):
    rng = np.random.default_rng(3)
    a = rng.standard_normal((1500, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    away = rng.standard_normal((1500, 64))
    away -= (away * a).sum(1, keepdims=True) * a
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    cosine = np.where(np.arange(1500) % 3 == 0, 0.899, 0.901)[:, None]      # just short of the threshold, and just beyond
    b = cosine * a + np.sqrt(1 - cosine ** 2) * away
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([a, b]))]
    out = dict(embeddings.near_duplicate_vectors(table(rows, "vec_id long, embedding array<double>"))
               .select("vec_id", "n_links").collect())
    assert [out[i] for i in range(3000)] == [int(i % 3 > 0) for i in range(1500)] * 2
