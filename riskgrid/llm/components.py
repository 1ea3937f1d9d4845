"""Connected components of a graph of links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (a, b: long) the smallest node it can reach: node, component.

    Every round ties the neighbours of a node to the smallest of them, first
    those above the node and then those below, until only stars are left. No
    task holds a component: smallest neighbours are aggregated and joined back.
    Links from a node to itself and links with a null are ignored.
    """
    pairs = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(links.where("a <> b").select(pairs.alias("p")).select("p.*").distinct(), "links")
    state = _summary(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = (edges.join(lowest, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("p"))
                 .select("p.*").where("a <> b").distinct())
        edges = stored(edges, "links")
        before, state = state, _summary(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
