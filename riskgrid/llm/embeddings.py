"""Near-duplicate vectors by randomly rotated binary codes.

Vectors are turned by random rotations and reduced to the signs of their
coordinates. Short runs of signs choose the cells in which vectors meet: two
similar vectors share at least one cell almost surely. There, the signs of one
vector and its stored correction factor give an unbiased estimate of its inner
product with another; only if the estimate's confidence bound reaches the
threshold is the cosine computed exactly, in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.llm import blocking
from riskgrid.llm.components import connected_components
from riskgrid.llm.tables import read, stored

MIN_COSINE = 0.9
RECALL = 0.9999         # least share of pairs right at the threshold that meet in a cell; closer pairs meet more surely
CELL_BITS = 7           # log2 of the unrelated vectors that share a cell on average
CONFIDENCE = 4.0        # standard errors within which an estimate is trusted
SEED = 7
PAIRS_AT_ONCE = 1 << 17


def rotation(size: int, number: int) -> np.ndarray:
    """A random orthogonal matrix; the same for the same arguments."""
    q, r = np.linalg.qr(np.random.default_rng([SEED, size, number]).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def cell_plan(rows: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """Signs per cell and number of cells per vector, for a table of ``rows`` vectors.

    More rows get longer cells, so cells keep their size, and more of them, so
    the share of pairs found stays.
    """
    signs = min(48, max(4, round(math.log2(rows + 1)) - CELL_BITS))
    meet = (1 - math.acos(min_cosine) / math.pi) ** signs
    return signs, math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _units(vectors) -> np.ndarray:
    x = np.array([np.asarray(v, np.float64) for v in vectors])
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cells(x: np.ndarray, signs: int, cells: int) -> np.ndarray:
    """For each vector a row of ``cells`` numbers, each made of ``signs`` signs."""
    size = x.shape[1]
    turns = -(-signs * cells // size)
    bits = np.concatenate([x @ rotation(size, 1 + t) > 0 for t in range(turns)], 1)[:, :signs * cells]
    return bits.reshape(len(x), cells, signs) @ (1 << np.arange(signs, dtype=np.int64))


def linked_rows(vectors: DataFrame, min_cosine: float, recall: float) -> DataFrame:
    """Links among distinct vectors (node: long, embedding, copies): a, b, links.

    A row says that ``a`` belongs with ``b``, or with b = a, and has ``links``
    more vectors within the threshold, copies included.
    """
    signs, cells = cell_plan(vectors.count(), min_cosine, recall)

    def assign(batches):
        for batch in batches:
            for size, rows in batch.groupby(batch["embedding"].map(len)):
                x = _units(rows["embedding"])
                numbers = _cells(x, signs, cells)
                factor = np.abs(x @ rotation(size, 0)).sum(1) / math.sqrt(size)
                for i in range(0, len(rows), 256):
                    part = rows.iloc[i:i + 256]
                    out = part.loc[part.index.repeat(cells)].assign(
                        factor=np.repeat(factor[i:i + 256], cells), number=np.tile(np.arange(cells), len(part)),
                        bits=numbers[i:i + 256].ravel())
                    yield out.assign(size=size)

    kind = dict(vectors.dtypes)["embedding"]
    rows = (vectors.mapInPandas(assign, f"node long, embedding {kind}, copies long, factor double, "
                                        "number int, bits long, size int")
            .withColumn("cell", F.xxhash64("size", "number", "bits")).drop("bits"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for size, same in rows.groupby("size"):
            found.append(_link(same.sort_values("place", kind="stable"), size, signs, cells, min_cosine))
        return pd.concat(found)

    return blocking.dealt(rows).groupBy("task").applyInPandas(link, "a long, b long, links long")


def _link(rows: pd.DataFrame, size: int, signs: int, cells: int, min_cosine: float) -> pd.DataFrame:
    x = _units(rows["embedding"])
    turned = (x @ rotation(size, 0)).astype(np.float32)
    code = np.where(turned > 0, np.float32(1), np.float32(-1)) / np.float32(math.sqrt(size))
    factor, copies = rows["factor"].to_numpy(), rows["copies"].to_numpy()
    error = CONFIDENCE * np.sqrt(np.maximum(1 - factor ** 2, 0)) / factor / math.sqrt(max(1, size - 1))
    number, numbers = rows["number"].to_numpy(), _cells(x, signs, cells)
    label, links = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    for all_a, all_b in blocking.pairs(*(rows[c].to_numpy() for c in ("place", "side", "within"))):
        for at in range(0, len(all_a), PAIRS_AT_ONCE):
            a, b = all_a[at:at + PAIRS_AT_ONCE], all_b[at:at + PAIRS_AT_ONCE]
            estimate = np.einsum("ij,ij->i", code[a], turned[b]) / factor[a]
            open_ = estimate + error[a] >= min_cosine
            a, b = a[open_], b[open_]
            near = np.einsum("ij,ij->i", x[a], x[b]) >= min_cosine
            a, b = a[near], b[near]
            # A pair that meets in several cells counts in the first of them.
            first = np.argmax(numbers[a] == numbers[b], axis=1) == number[a]
            a, b = a[first], b[first]
            label = blocking.unite(label, a, b)
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
    node = rows["node"].to_numpy()
    some = links > 0
    return pd.DataFrame({"a": node, "b": node[label], "links": links})[some]


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> DataFrame:
    """Link rows of ``vectors`` (vec_id: long, embedding) by cosine similarity.

    Returns vec_id, n_links (other rows linked directly), component_id (the
    smallest vec_id that links reach, its own included) and kept (vec_id is
    that smallest one). Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, nor do vectors of different
    length. Equal vectors are compared once and counted as often as they occur.
    """
    valid = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) "
                   "and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)")
    rows = vectors.select("vec_id", "embedding", F.coalesce(valid, F.lit(False)).alias("valid"))
    distinct = stored(rows.where("valid").groupBy("embedding")
                      .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).where("node is not null"),
                      "distinct_vectors")
    links = stored(linked_rows(distinct.select("node", "embedding", "copies"), min_cosine, recall), "vector_links")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("others"))
    groups = connected_components(links.select("a", "b"))
    known = (distinct.join(counts, "node", "left").join(groups, "node", "left")
             .select("embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    linked = rows.where("valid").join(known, "embedding", "left").select("vec_id", "n_links", "component_id")
    alone = rows.where("not valid").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every embedding, whatever its label."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"))
