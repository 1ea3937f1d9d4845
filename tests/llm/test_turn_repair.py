"""Repairs of conversations against a search through all edits."""

import hashlib
import random
from functools import lru_cache

import numpy as np

from riskgrid.llm import turn_repair


def cheapest(symbols):
    """Cost and edits of the best repair, first in the alphabet among equals."""
    @lru_cache(None)
    def go(at, last, inserted):
        to = 3 if last == 2 else 2
        found = [(0, "")] if at == len(symbols) and last in (0, 3) else []
        moves = [("I", 2, at, to, inserted + 1)] if inserted < 2 else []
        if at < len(symbols):
            role, fault = symbols[at] % 4, symbols[at] // 4
            moves.append(("D", 3, at + 1, last, 0))
            if fault < 2:
                moves.append(("R", 2 + fault, at + 1, to, 0))
                if role + 1 == to or (role == 0 and last == 0):
                    moves.append(("K", fault, at + 1, role + 1, 0))
        for edit, cost, *state in moves:
            if rest := go(*state):
                found.append((cost + rest[0], edit + rest[1]))
        return min(found, default=None)

    return go(0, 0, 0)


def test_block_tables_find_the_cheapest_edits():
    rng = random.Random(5)
    cases = [[rng.choice([0, 1, 2, 1, 2, 3, 4, 5, 6, 8, 11]) for _ in range(rng.randrange(14))] for _ in range(600)]
    found = turn_repair.repairs([np.array(c, np.int64) for c in cases])
    assert [f[:2] for f in found] == [cheapest(tuple(c)) for c in cases]


def test_odd_conversations(table):
    # Made-up chats: a good one, faults of each kind, nulls, equal turns, one of nothing but blanks.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello!"),
            (2, 5, "user", "One."), (2, 5, "user", "One."), (2, 7, "user", "Two"), (2, None, "assistant", "Zero."),
            (3, 0, None, None), (3, None, "user", " \n"), (None, 0, "User", "Hm."), (None, 1, "assistant", "Yes. \t"), (4, 1, "", "x.")]
    report, repaired = turn_repair.repair_turns(table(rows, "conv_id long, turn int, role string, text string")
                                                .selectExpr("*", "1 as at", "2 as said"))
    assert sorted(map(tuple, report.collect()), key=repr) == sorted([
        (1, 0, 0, 0, 0, 0, 0, "KKK"), (2, 1, 0, 1, 1, 2, *cheapest((2, 1, 9, 5))), (3, 0, 2, 0, 0, 1, 6, "DD"),
        (None, 0, 0, 0, 0, 1, 2, "RK"), (4, 0, 0, 0, 0, 0, 3, "D")], key=repr)
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: (r["at"], r["part"])):
        texts.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert texts[None] == ["user:Hm.", "assistant:Yes. \t"] and set(texts) == {1, 2, None}
    digests = dict(map(tuple, turn_repair.conversation_digests(repaired).collect()))
    assert digests == {c: hashlib.sha256("\n".join(t).encode()).hexdigest() for c, t in texts.items()}


def test_long_conversation(table):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"No. {i}.") for i in range(10_001)]
    report, repaired = turn_repair.repair_turns(table(rows, "conv_id int, turn int, role string, text string"))
    (row,) = report.collect()
    assert row["cost"] == 2 and row["audit"] == "K" * 10_001 + "I" and repaired.count() == 10_002
    empty = turn_repair.repair_turns(table([], "conv_id int, turn int, role string, text string"))
    assert [e.count() for e in empty] == [0, 0] and turn_repair.conversation_digests(empty[1]).count() == 0
