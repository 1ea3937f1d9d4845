"""Packing of tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut into full pieces, the shorter piece
first; what is left over is packed by a grouping genetic algorithm. Pieces are
dealt into blocks of bounded size. For every block several islands evolve
packings of their own: a child takes whole well-filled sequences from one
parent, drops the copies of their pieces from the other parent's sequences and
best-fits the pieces displaced by that. Between epochs every island sends its
best packing to the next one; the block keeps the best of all.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.llm.byte_tokens import tokenizer
from riskgrid.llm.tables import parts, read, stored

BLOCK_PIECES = 1 << 14
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 12
POPULATION = 4


def cut_pieces(documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise ``text`` and cut it: doc_id, piece, start, length, ids_crc32. Null texts are empty."""
    def cut(batches):
        for part in parts(batches):
            rows = []
            for row, text in enumerate(part.column("text").to_pylist()):
                ids = tokenizer(tokenizer_path).encode(text or "") + np.array([end_id], "<u4").tobytes()
                n = len(ids) // 4
                ends = range(n % capacity or capacity, n + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity)
                    start = 0 if piece == 0 else start
                    rows.append((row, piece, start, end - start, zlib.crc32(ids[4 * start:4 * end])))
            row, piece, *numbers = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()),
                 *(pa.array(n, pa.int64()) for n in numbers)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, items: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Put ``items``, longest first, each into the fullest sequence that still has room.

    ``bins`` has the sequence of every piece, -1 for those not placed yet.
    """
    bins = bins.copy()
    fill = np.bincount(bins[bins >= 0], lengths[bins >= 0]).astype(np.int64)
    open_bins: dict[int, list[int]] = {}
    free = 0                                   # bit r is set if a sequence has room for exactly r tokens
    for b in np.flatnonzero((fill > 0) & (fill < capacity)).tolist():
        open_bins.setdefault(capacity - int(fill[b]), []).append(b)
        free |= 1 << capacity - int(fill[b])
    following = len(fill)
    for i in items[np.argsort(-lengths[items], kind="stable")].tolist():
        need = int(lengths[i])
        fits = free >> need
        if fits:
            room = need + (fits & -fits).bit_length() - 1
            b = open_bins[room].pop()
            if not open_bins[room]:
                free &= ~(1 << room)
        else:
            room, b, following = capacity, following, following + 1
        bins[i] = b
        if room > need:
            open_bins.setdefault(room - need, []).append(b)
            free |= 1 << room - need
    return np.unique(bins, return_inverse=True)[1]


def crossover(lengths, mother, father, capacity, rng) -> np.ndarray:
    """Inject some of the father's fullest sequences into the mother's packing."""
    fill = np.bincount(father, lengths)
    best = np.argsort(-fill, kind="stable")[:max(1, len(fill) // 2)]
    taken = rng.choice(best, max(1, len(best) // 10), replace=False)
    injected = np.isin(father, taken)
    broken = np.isin(mother, mother[injected])     # sequences that hold a copy of an injected piece
    child = np.where(broken, -1, mother)
    child[injected] = mother.max() + 1 + father[injected]
    return best_fit(lengths, np.flatnonzero(broken & ~injected), child, capacity)


def evolve(lengths: np.ndarray, known: list[np.ndarray], capacity: int, seed: int) -> np.ndarray:
    """The best packing after ``GENERATIONS``, from known ones and randomised best fits."""
    rng = np.random.default_rng(seed)
    least = -(-int(lengths.sum()) // capacity)
    worth = lambda p: float(np.mean((np.bincount(p, lengths) / capacity) ** 2))
    group, everything, nothing = list(known), np.arange(len(lengths)), np.full(len(lengths), -1)
    while len(group) < POPULATION:
        start = nothing.copy()
        if group:                                  # some pieces already paired at random
            start[rng.permutation(len(lengths))[:len(lengths) // 50]] = np.arange(len(lengths) // 50)
        group.append(best_fit(lengths, everything[start < 0], start, capacity))
    for _ in range(GENERATIONS):
        group.sort(key=worth, reverse=True)
        if group[0].max() + 1 <= least:
            break
        mother, father = rng.choice(POPULATION, 2, replace=False)
        group[-1] = max(group[-1], crossover(lengths, group[mother], group[father], capacity, rng), key=worth)
    return max(group, key=worth)


def pack_pieces(pieces: DataFrame, capacity: int, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (doc_id, piece, start, length, ids_crc32).

    The pieces of a sequence stand one behind the other from offset 0. A piece
    as long as a sequence has one to itself.
    """
    full = F.col("length") >= capacity
    alone = (pieces.where(full).withColumn("sequence_id", -1 - F.monotonically_increasing_id())
             .withColumn("offset", F.lit(0).cast("long")))
    rest = pieces.where(~full)
    n_blocks = max(1, -(-rest.count() // block_pieces))
    columns = pieces.columns
    blocks = stored(rest.groupBy(F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(n_blocks)).alias("block"))
                    .agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("items")), "packing_blocks")
    state = blocks.select("block", F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island"),
                          F.col("items.length").alias("lengths"), F.lit(None).cast("array<int>").alias("bins"))

    def run(key, rows):
        lengths = np.array(rows["lengths"].iloc[0], np.int64)
        known = [np.array(b, np.int64) for b in rows["bins"] if b is not None]
        best = evolve(lengths, known, capacity, seed=(key[0] * ISLANDS + key[1]) * (POPULATION + 1) + len(known))
        return pd.DataFrame({"block": [key[0]], "island": [key[1]], "lengths": [lengths], "bins": [best]})

    for epoch in range(EPOCHS):
        if epoch:   # every island's best packing also goes to the next island
            state = state.withColumn("island", F.explode(F.array("island", (F.col("island") + 1) % ISLANDS)))
        state = stored(state.groupBy("block", "island").applyInPandas(
            run, "block long, island int, lengths array<long>, bins array<int>"), "packing_islands")
    best = state.groupBy("block").agg(F.min_by("bins", F.struct(F.array_max("bins"), "island")).alias("bins"))

    def place(batches):
        for batch in batches:
            for block, items, bins in zip(batch["block"], batch["items"], batch["bins"]):
                rows = pd.DataFrame(list(items), columns=columns).assign(bin=np.array(bins, np.int64))
                rows = rows.sort_values("bin", kind="stable")
                rows["offset"] = rows.groupby("bin")["length"].cumsum() - rows["length"]
                yield rows.assign(sequence_id=block * (1 << 24) + rows["bin"])[[*columns, "sequence_id", "offset"]]

    packed = blocks.join(best, "block").mapInPandas(place, alone.schema)
    return alone.unionByName(packed)


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack ``documents`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Every document ends with ``end_id``. Returns one row per piece: doc_id,
    piece, start (its document's tokens before it), length, ids_crc32 (checksum
    of its ids as little-endian 32-bit numbers), sequence_id and offset. Null
    and empty texts are a single end mark. Repeated rows are packed like any
    others. The tokenizer file must be readable on every executor.
    """
    return pack_pieces(stored(cut_pieces(documents, tokenizer_path, capacity, end_id), "token_pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 1024 tokens of the 50k byte-level vocabulary."""
    return pack_documents(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
