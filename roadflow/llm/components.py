"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Edges for each partition that a round writes, so that small graphs do not leave hundreds of tiny files.
EDGES = 200_000


def _stars(edges: DataFrame, larger: bool, partitions: int) -> DataFrame:
    """Point neighbours at the least node around each node: those above it (``larger``), or below it and itself."""
    a, b = edges.select(F.col("a").alias("u"), F.col("b").alias("v")), edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    around = a.unionByName(b) if larger else b
    # Written out, so that the join below has a shuffle on either side and a hub's partition can be split.
    least = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).coalesce(partitions).checkpoint()
    if larger:
        out = around.where("v > u").join(least.hint("merge"), "u").select(F.col("m").alias("a"), F.col("v").alias("b"))
    else:
        out = around.join(least.hint("merge"), "u").select(F.col("m").alias("a"), F.col("v").alias("b"))
        out = out.unionByName(least.select(F.col("m").alias("a"), F.col("u").alias("b")))
    return out.where("a < b").distinct().coalesce(partitions).checkpoint()


def components(edges: DataFrame) -> DataFrame:
    """The nodes of ``edges`` (a, b: long) with their component, the smallest node that they reach.

    Alternates between pointing larger and smaller neighbours at a node's least neighbour, until
    every component is one star. Nodes without an edge to another node are not listed.
    Joins are merge joins: a broadcast in every round would gather on Spark's driver.
    """
    edges = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        partitions = state[0] // EDGES + 1
        before, edges = state, _stars(_stars(edges, True, partitions), False, partitions)
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )
