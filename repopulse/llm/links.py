"""Connected groups of linked rows, found by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.session import checkpoint_root


def _star(pairs: DataFrame) -> DataFrame:
    """Link the neighbours of each node `u`, and `u` itself, to the least of them."""
    least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    moved = pairs.join(least, "u").select(F.col("v").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select(F.col("u").alias("a"), F.col("least").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """Groups of nodes connected by `edges` (columns a and b): `node` and `component`, its least node.

    Alternating large and small stars: nodes pass each other on to their least
    neighbour until every node is linked to the least of its group.  The number of
    rounds grows with the logarithm of the number of nodes, no task holds a group,
    and each round is checkpointed.  Nodes without a link to another are left out.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = _star(both).where("a > b")
        edges = _star(large.select(F.col("a").alias("u"), F.col("b").alias("v"))).where("a > b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    tops = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops)
