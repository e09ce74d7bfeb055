"""Connected components of an undirected graph, in a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formwright.session import reliable_checkpoint

#: Tasks that may share the neighbours of one node.
SALTS = 32


def _beside_least(edges: DataFrame, least: Column) -> DataFrame:
    """``edges`` with ``least``, an aggregate over all neighbours ``b`` of their node ``a``.

    Edges are salted, so a node with many neighbours is spread over several tasks; a node has at
    most one row per edge on the other side of the join."""
    salted = edges.withColumn("salt", F.pmod(F.hash("b"), F.lit(SALTS)))
    parts = salted.groupBy("a", "salt").agg(F.min("b").alias("b"))
    return salted.join(parts.select("a", "salt").join(parts.groupBy("a").agg(least.alias("least")), "a"), ["a", "salt"]).drop("salt")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (long columns ``a`` and ``b``).

    A component is named after its smallest node.  Each round hangs the neighbours of every node
    below their smallest one, first those larger than the node, then the others, until all
    components are stars.  The neighbours of a node are never gathered in one place."""
    swap = lambda e: e.select(F.col("b").alias("a"), F.col("a").alias("b"))
    down = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    down, before = reliable_checkpoint(down), None
    while True:
        state = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                down.select("b", "b").distinct())
        before = state
        both = down.union(swap(down))
        large = _beside_least(both, F.least("a", F.min("b"))).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = reliable_checkpoint(large)
        small = _beside_least(large, F.min("b")).select(
            F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        down = reliable_checkpoint(small.distinct())
