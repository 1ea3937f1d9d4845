"""Comparison of rows that share a cell, in tasks of bounded size.

Similarity searches put rows into cells so that similar rows meet in one. The
helpers here drop rows that are alone, cut crowded cells into parts whose pairs
are compared in separate tasks, and walk over the pairs in numpy. No pair is
ever written out: what leaves a task grows with its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.llm.tables import stored

PART = 4096             # rows of one cell that a task compares with as many others
TASK_ROWS = 1 << 16     # rows of many small cells that go to one task


def dealt(rows: DataFrame, part: int = PART, task_rows: int = TASK_ROWS) -> DataFrame:
    """Deal ``rows`` (cell: long, node: long, ...) into tasks.

    Adds ``task``, to be grouped by; ``place``, equal for rows to be compared;
    ``side``, the part of a crowded cell a row is from; and ``within``, whether
    pairs of one part count in this place. Every pair of a cell counts once.
    """
    sizes = stored(rows.groupBy("cell").agg(F.count("*").alias("rows")).where("rows > 1")
                   .withColumn("parts", F.ceil(F.col("rows") / part).cast("int")), "crowded_cells")
    total = sizes.agg(F.sum(F.col("rows") * F.col("parts"))).first()[0] or 0
    side = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    placed = (rows.join(sizes, "cell").withColumn("side", side).withColumn("other", other)
              .withColumn("place", F.xxhash64("cell", F.least("side", "other"), F.greatest("side", "other")))
              .withColumn("within", F.col("side") == F.col("other")))
    return (placed.withColumn("task", F.pmod("place", F.lit(max(1, -(-total // task_rows)))))
            .drop("cell", "rows", "parts", "other"))


def pairs(place: np.ndarray, side: np.ndarray, within: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row numbers of all pairs to compare; ``place`` must be sorted."""
    at, step = np.arange(len(place)), 1
    while len(at):
        at = at[at + step < len(place)]
        at = at[place[at] == place[at + step]]
        counts = within[at] | (side[at] != side[at + step])
        yield at[counts], at[counts] + step
        step += 1


def unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of linked rows; a group's label is its first row."""
    while True:
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
        if not len(a):
            return label
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, np.maximum(label[a], label[b]), low)
        while not np.array_equal(label, label[label]):
            label = label[label]
