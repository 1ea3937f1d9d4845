"""Exact duplicates against grouping in Python."""

import hashlib
import re

from riskgrid.llm import equal_texts


def by_hand(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[ \x09-\x0d]+", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    out = []
    for plain, members in groups.items():
        members.sort(key=lambda m: m[:3])
        digest = hashlib.sha256(plain.encode()).hexdigest()
        out += [(m[3], members[0][3], len(members), i == 0, digest) for i, m in enumerate(members)]
    return sorted(out, key=repr)


def test_groups_of_equal_texts(table):
    # Made-up texts: white space of all kinds, one that is not white space here, ties, nulls, long ones.
    odd = ["a b", "ab", " a\x0bb\r\n", "a b", "A b", "", None, "\t", "x" * 100_000, "x " * 100_000, "ä b", "b ä"]
    rows = [(i, t) for i, t in enumerate(odd * 3)] + [(None, "a b"), (None, "zz"), (5, "ab"), (5, "ab")]
    rows += [(1000 + i, "copied text" + " " * (i % 3)) for i in range(300)]
    documents = table(rows, "doc_id long, text string").selectExpr("*", "1 as `key`", "'x' as `row`", "2 as kept")
    for part_rows in (equal_texts.PART_ROWS, 7):        # in one place, and in parts
        found = equal_texts.exact_duplicates(documents, part_rows)
        assert found.columns == ["doc_id", "key", "row", "keep_id", "group_size", "kept", "text_sha256"]
        assert sorted(map(tuple, found.drop("key", "row").collect()), key=repr) == by_hand(rows)


def test_no_documents(table):
    assert equal_texts.exact_duplicates(table([], "doc_id long, text string")).count() == 0
