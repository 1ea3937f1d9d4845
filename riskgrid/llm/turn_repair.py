"""Repair of conversations whose turns don't alternate as a chat template asks.

A good conversation is an optional system message followed by pairs of a user's
and an assistant's message. The cheapest edits that lead there are a shortest
path over messages and four states: nothing written yet, or the role written
last. What the rest of a conversation costs from each state depends on little:
without their common part, only a few dozen such cost vectors exist. As in the
method of the Four Russians, a table therefore holds what every block of
``BLOCK`` messages does to every cost vector. Conversations are read block by
block from their end; then each block is expanded, from its last message to its
first, to find the edits themselves. Cost vectors also rank the edits that follow
from each state, so that of equally cheap repairs the same one is always taken.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.llm.tables import map_texts, stored

BLOCK = 4
KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2       # what an edit costs
TRUNCATED = 1                                   # for each message without an end that stays
START, SYSTEM, USER, ASSISTANT = range(4)       # the last role written
PIECE = 12                                      # log2 of the messages that one row of symbols holds
WHITE = r"[ \x09-\x0D]"
ROLES = {"u": "user", "a": "assistant"}
# A message's symbol is its role (s, u, a, other) plus 4 if it is truncated or 8 if it has to go.
# For the tables all that have to go are alike, and one more symbol fills up the first block.
GONE, FILL, SYMBOLS = 8, 9, 10


def edits(symbol: int, last: int) -> list[tuple[str, int, int, str]]:
    """What can be done with a message after the role ``last``: edit, cost, role written, how it is written."""
    found = [("D", DELETE, last, "-")]
    if symbol != GONE:
        extra, role = TRUNCATED * (symbol // 4), symbol % 4
        into = ASSISTANT if last == USER else USER
        found.append(("R", REROLE + extra, into, "ua"[into == ASSISTANT]))
        if role == into - 1 or (role == 0 and last == START):
            found.append(("K", KEEP + extra, role + 1, "="))
    return found


def step(behind: tuple, symbol: int) -> tuple[tuple, int, list]:
    """The cost vector before a message from the one ``behind`` it, what the message adds, and the edits per state."""
    costs, ranks = behind
    if symbol == FILL:
        return behind, 0, [("", "", s) for s in range(4)]
    best = []
    for state in range(4):
        options, last, inserted = [], state, ""
        for n in range(3):                          # messages inserted before this one
            options += [(n * INSERT + cost + costs[to], "I" * n + edit, ranks[to], inserted + written, to)
                        for edit, cost, to, written in edits(symbol, last)]
            last = ASSISTANT if last == USER else USER
            inserted += "ua"[last == ASSISTANT]
        best.append(min(options))
    least, order = min(b[0] for b in best), sorted({b[1:3] for b in best})
    ahead = tuple(b[0] - least for b in best), tuple(order.index(b[1:3]) for b in best)
    return ahead, least, [(b[1], b[3], b[4]) for b in best]


class Tables:
    """Cost vectors, numbered, and what single messages and whole blocks do to them."""

    def __init__(self):
        # At the end a user's message needs an answer, and a system message needs a pair.
        self.vectors = [((0, 2 * INSERT, INSERT, 0), (0, 2, 1, 0))]
        number, ahead, gain, self.moves = {self.vectors[0]: 0}, [], [], []
        for vector in self.vectors:                 # grows until no new vector turns up
            steps = [step(vector, x) for x in range(SYMBOLS)]
            for to, _, _ in steps:
                if to not in number:
                    number[to] = len(number)
                    self.vectors.append(to)
            ahead.append([number[s[0]] for s in steps])
            gain.append([s[1] for s in steps])
            self.moves.append([s[2] for s in steps])
        self.ahead = np.array(ahead)
        self.block_ahead, self.block_gain = self.ahead, np.array(gain)
        for _ in range(BLOCK - 1):                  # one more message in front
            first = self.ahead[self.block_ahead], self.block_gain[:, None] + np.array(gain)[self.block_ahead].transpose(0, 2, 1)
            self.block_ahead = first[0].transpose(0, 2, 1).reshape(len(ahead), -1)
            self.block_gain = first[1].reshape(len(ahead), -1)

    @lru_cache(maxsize=1 << 16)
    def expand(self, behind: int, block: int, state: int) -> tuple[str, tuple[str, ...], int]:
        """The edits of a block entered in ``state``, what is written for each message, and the state after it."""
        symbols = [block // SYMBOLS ** k % SYMBOLS for k in range(BLOCK)]   # from the last message to the first
        moves = []
        for symbol in symbols:
            moves.append(self.moves[behind][symbol])
            behind = int(self.ahead[behind, symbol])
        audit, written = "", []
        for symbol, move in zip(symbols[::-1], moves[::-1]):
            edit, text, state = move[state]
            audit += edit
            if symbol != FILL:
                written.append(text)
        return audit, tuple(written), state


@lru_cache(maxsize=1)
def tables() -> Tables:
    """Built once per worker process."""
    return Tables()


def repairs(conversations: list[np.ndarray]) -> list[tuple[int, str, list[str], str]]:
    """Per conversation, given as symbols: cost, edits, what is written for each message, and at the end."""
    table, power = tables(), SYMBOLS ** np.arange(BLOCK)[::-1]
    sizes = np.array([-(-len(c) // BLOCK) for c in conversations], np.int64)
    rows = [np.r_[np.full(-len(c) % BLOCK, FILL), np.minimum(c, GONE)] for c in conversations]
    blocks = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64).reshape(-1, BLOCK) @ power
    ends, longest = np.cumsum(sizes), np.argsort(-sizes, kind="stable")
    vector, cost, behind = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), np.zeros(len(blocks), np.int64)
    for k in range(int(sizes.max(initial=0))):      # the k-th block from the end of all that have one
        here = longest[:np.count_nonzero(sizes > k)]
        at = ends[here] - 1 - k
        behind[at] = vector[here]
        cost[here] += table.block_gain[vector[here], blocks[at]]
        vector[here] = table.block_ahead[vector[here], blocks[at]]
    out = []
    for i, end in enumerate(ends.tolist()):
        state, audit, written = START, [], []
        for at in range(end - int(sizes[i]), end):
            edit, texts, state = table.expand(int(behind[at]), int(blocks[at]), state)
            audit.append(edit)
            written += texts
        missing = {SYSTEM: "ua", USER: "a"}.get(state, "")
        out.append((int(cost[i]) + table.vectors[vector[i]][0][START], "".join(audit) + "I" * len(missing), written, missing))
    return out


def in_order(messages: DataFrame) -> DataFrame:
    """``messages`` (conv_id, turn, role, text) stored by conversation, turn, role and text.

    ``at`` counts in that order and has no gap within a conversation and file;
    ``said`` is a digest of conversation, role and text. Ranges are chosen by
    turns and the beginnings of texts, so a long conversation fills many tasks.
    """
    space = lambda c: F.coalesce(c, F.lit(" ")).alias(c)
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), space("role"), space("text"))
    said = F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256)
    return stored(rows.withColumn("begin", F.left("text", F.lit(32))).repartitionByRange("conv_id", "turn", "role", "begin")
                  .sortWithinPartitions("conv_id", "turn", "role", "text").drop("begin")
                  .select("*", said.alias("said"), F.monotonically_increasing_id().alias("at")), "ordered_messages")


def repair_turns(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest repair of each conversation in ``messages`` (conv_id, turn, role, text).

    Messages are taken by turn, those without one first; null roles and texts are
    read as one space, and other columns are left out. Blank messages and those
    whose role and text came before have to go. Others can be kept, deleted or get
    another role; empty messages can be inserted.

    Returns a report and the repaired messages. The report has a row per
    conversation: conv_id, gaps (turns missing in between), blank, duplicate,
    truncated (messages by their first fault), illegal (neighbours whose roles
    don't follow each other), cost and audit, a letter per edit: K(eep), R(erole),
    D(elete), I(nsert). Of equally cheap repairs it has the first in the alphabet.
    The messages have conv_id, at, part, role and text; ``at`` and ``part`` give
    their order. Messages without a conv_id form one conversation. The audit of a
    conversation is put together in one task, which holds a few bytes per message.
    """
    rows = in_order(messages)
    first = rows.groupBy("said").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    blank = ~F.col("text").rlike(r"[^ \x09-\x0D]")
    fault = (F.when(blank, "blank").when(F.col("at") > F.col("first"), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?]{WHITE}*\z"), "truncated").otherwise("none"))
    role = F.position(F.left("role", F.lit(1)), F.lit("sua"))        # an empty role has no initial
    role = F.when((role == 0) | (F.col("role") == ""), 3).otherwise(role - 1)
    symbol = role + F.when(F.col("fault") == "none", 0).when(F.col("fault") == "truncated", 4).otherwise(8)
    marked = (rows.join(first, "said", "left").withColumn("fault", fault)
              .select("conv_id", "turn", "at", "fault", F.lower(F.hex(symbol.cast("long"))).alias("symbol")))
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    marked = stored(marked, "marked_messages")
    counts = marked.groupBy("conv_id").agg(gaps, *faults)

    def listed(*columns):
        return F.sort_array(F.collect_list(F.struct(*columns)))

    pieces = (marked.groupBy("conv_id", F.shiftright("at", PIECE)).agg(F.min("at").alias("first"), listed("at", "symbol").alias("row"))
              .select("conv_id", "first", F.array_join("row.symbol", "").alias("symbols")))

    def repair(part):
        found = part.column("pieces").to_pylist()
        symbols = [np.array([int(x, 16) for p in pieces for x in p["symbols"]], np.int64) for pieces in found]
        cost, audit, written, missing = zip(*repairs(symbols))
        illegal = [int(np.count_nonzero(~np.isin(s[:-1] % 4 * 4 + s[1:] % 4, [1, 6, 9]))) for s in symbols]     # su, ua, au
        lists = []
        for pieces, texts in zip(found, written):
            ends = np.cumsum([len(p["symbols"]) for p in pieces]).tolist()
            lists.append([{"first": p["first"], "written": texts[end - len(p["symbols"]):end]} for p, end in zip(pieces, ends)])
        kind = pa.list_(pa.struct([("first", pa.int64()), ("written", pa.list_(pa.string()))]))
        return [pa.array(illegal, pa.int64()), pa.array(cost, pa.int64()), pa.array(audit), pa.array(missing), pa.array(lists, kind)]

    plans = stored(map_texts(pieces.groupBy("conv_id").agg(listed("first", "symbols").alias("pieces")), repair, ["conv_id"],
                             "illegal long, cost long, audit string, missing string, "
                             "pieces array<struct<first:bigint,written:array<string>>>"), "repair_plans")
    names = plans.select(F.col("conv_id").alias("_id"), "illegal", "cost", "audit")
    report = (counts.join(names, F.col("conv_id").eqNullSafe(F.col("_id")))
              .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
    return report, _written(rows, plans)


def _written(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The messages that ``plans`` leave, change and insert."""
    role = lambda c: F.when(c == "u", ROLES["u"]).otherwise(ROLES["a"])
    new = lambda letters: F.transform(F.filter(F.split(letters, ""), lambda c: c != ""),
                                      lambda c: F.struct(role(c).alias("role"), F.lit("").alias("text")))
    edits = (plans.select(F.explode("pieces").alias("piece")).select("piece.first", F.posexplode("piece.written").alias("n", "edit"))
             .select((F.col("first") + F.col("n")).alias("at"), "edit"))
    own, before = F.right("edit", F.lit(1)), F.expr("left(edit, length(edit) - 1)")
    kept = F.when(own == "-", F.array()).otherwise(
        F.array(F.struct(F.when(own == "=", F.col("role")).otherwise(role(own)).alias("role"), F.col("text").alias("text"))))
    changed = rows.join(edits, "at").select("conv_id", "at", F.posexplode(F.concat(new(before), kept)).alias("part", "m"))
    last = plans.where("missing <> ''").select("conv_id", F.lit(2**63 - 1).alias("at"), F.posexplode(new(F.col("missing"))).alias("part", "m"))
    return changed.unionByName(last).select("conv_id", "at", "part", "m.role", "m.text")


def conversation_digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, from messages (conv_id, at, part, role, text).

    Such a digest can only be taken from the first line to the last, so a
    conversation streams through one task, which holds a single batch of it.
    """
    def digest(batches):
        current, running = None, None
        for batch in batches:
            ids, ended = batch.column("conv_id").to_pylist(), []
            for conv_id, role, text in zip(ids, batch.column("role").to_pylist(), batch.column("text").to_pylist()):
                if running is None or conv_id != current:
                    if running is not None:
                        ended.append((current, running.hexdigest()))
                    current, running = conv_id, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            kind = batch.schema.field("conv_id").type
            yield rows(ended, kind)
        if running is not None:
            yield rows([(current, running.hexdigest())], kind)

    def rows(found, kind):
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in found], kind), pa.array([d for _, d in found], pa.string())],
                                          ["conv_id", "sha256"])

    return (messages.repartition("conv_id").sortWithinPartitions("conv_id", "at", "part").select("conv_id", "role", "text")
            .mapInArrow(digest, f"conv_id {dict(messages.dtypes)['conv_id']}, sha256 string"))
