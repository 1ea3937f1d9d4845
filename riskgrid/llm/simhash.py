"""Near-duplicates by SimHash fingerprints that differ in a few bits.

A fingerprint is mapped to the bit counts of its 32 two-bit segments. The
Manhattan distance of two such count vectors never exceeds the number of
differing bits, so it is searched instead: the segments form bands, and vectors
within distance d agree in all but d bands. Vectors that agree in a choice of
bands meet in one grid cell; there the Manhattan bound goes first and the
differing bits of the fingerprints decide.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.llm import blocking
from riskgrid.llm.components import connected_components
from riskgrid.llm.tables import map_texts, read, stored

SHINGLE = 3             # words
MAX_BITS = 3            # differing bits of linked fingerprints
SEED = 42
CHUNK = 1 << 16         # shingles of a text counted at once
LOW_BITS = 0x5555555555555555   # the lower bit of each segment


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of the word shingles of ``text``, A-Z in lower case; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        part = words[at:min(at + CHUNK, n) + shingle - 1]
        grams = map(b" ".join, zip(*(part[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(g, SEED) for g in grams], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Replace ``text`` by ``fingerprint``, the 64 bits as a long."""
    kept = [c for c in documents.columns if c not in ("text", "fingerprint")]

    def compute(part):
        return [np.array([fingerprint(t, shingle) for t in part.column("text").to_pylist()], np.uint64).view(np.int64)]

    return map_texts(documents.select(*kept, F.col("text").cast("binary").alias("text")), compute, kept, "fingerprint long")


def segment_counts(bits):
    """Bit counts of the two-bit segments, each written in its own two bits as 00, 01 or 11.

    Written so, the Manhattan distance of two count vectors is the number of
    bits in which they differ. Works on columns and on numpy arrays.
    """
    if isinstance(bits, np.ndarray):
        low, high = np.uint64(LOW_BITS), bits >> np.uint64(1)
        return ((bits | high) & low) | ((bits & high & low) << np.uint64(1))
    high = F.shiftrightunsigned(bits, 1)
    low = F.lit(LOW_BITS)
    return bits.bitwiseOR(high).bitwiseAND(low).bitwiseOR(
        F.shiftleft(bits.bitwiseAND(high).bitwiseAND(low), 1))


def grid_masks(max_bits: int) -> list[int]:
    """Bits of each choice of three bands out of ``max_bits + 3``, as signed longs."""
    bands = np.array_split(np.arange(32), max_bits + 3)
    masks = [sum(3 << 2 * int(s) for s in band) for band in bands]
    return [m - (1 << 64) * (m >> 63) for chosen in combinations(masks, 3) for m in [reduce(int.__or__, chosen)]]


def fingerprint_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Group distinct fingerprints (fingerprint: long) that chains of links connect: node, component."""
    counts = segment_counts(F.col("fingerprint"))
    cells = F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("counts").bitwiseAND(F.lit(m)))
                                for i, m in enumerate(grid_masks(max_bits))])).alias("cell")
    rows = prints.withColumn("counts", counts).select(cells, F.col("fingerprint").alias("node"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place", kind="stable")
        bits = rows["node"].to_numpy(np.int64).view(np.uint64)
        counts, label = segment_counts(bits), np.arange(len(rows))
        for a, b in blocking.pairs(*(rows[c].to_numpy() for c in ("place", "side", "within"))):
            near = np.bitwise_count(counts[a] ^ counts[b]) <= max_bits
            a, b = a[near], b[near]
            linked = np.bitwise_count(bits[a] ^ bits[b]) <= max_bits
            label = blocking.unite(label, a[linked], b[linked])
        node = rows["node"].to_numpy()
        return pd.DataFrame({"a": node, "b": node[label]})[label != np.arange(len(rows))].drop_duplicates()

    return connected_components(blocking.dealt(rows).groupBy("task").applyInPandas(link, "a long, b long"))


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Add ``fingerprint`` (16 hex digits) and ``component_id`` to ``documents`` (doc_id, text, ...).

    ``component_id`` is the smallest doc_id that links reach, its own included.
    Null texts and texts without words have fingerprint zero, which links like
    any other. Rows with a null doc_id take part; a group of only such rows has
    a null component_id. ``text`` is dropped, other columns pass through.
    """
    prints = stored(fingerprints(documents.drop("component_id"), shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    groups = fingerprint_groups(distinct.select("fingerprint"), max_bits)
    root = F.coalesce("component", "fingerprint")
    labelled = (distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                .select("fingerprint", "first_id", root.alias("root")))
    smallest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    ids = labelled.join(smallest, "root").select("fingerprint", "component_id")
    return (prints.join(ids, "fingerprint")
            .withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "fingerprint", "component_id")
