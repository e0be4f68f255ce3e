"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubfolio.sources.sinks import materialize


def _hook(edges: DataFrame, smaller: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest of them: those below the node, or those above it."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    side = both.filter(F.col("v") < F.col("u")) if smaller else both
    least = side.groupBy("u").agg(F.least(F.min("v"), F.min("u")).alias("m"))
    rows = side.filter(F.col("v") < F.col("u") if smaller else F.col("v") > F.col("u")).join(least, "u")
    tied = rows.select(F.col("v").alias("a"), F.col("m").alias("b"))
    if smaller:
        tied = tied.unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return tied.filter(F.col("a") != F.col("b")).distinct()


def smallest_members(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): the root is the smallest node it is connected to.

    Alternating star contraction: each round ties nodes to ever smaller
    neighbours until only stars are left, which takes a number of rounds that
    grows with the logarithm of the graph's diameter.  Every round is written
    to the shared folder.  Loops and repeated edges do no harm; without edges
    the result is empty.
    """
    now = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .filter(F.col("a") != F.col("b")).distinct())
    state = F.struct(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum"))
    before, after = None, now.agg(state).first()[0]
    while before != after:
        now = materialize(_hook(_hook(now, smaller=False), smaller=True))
        before, after = after, now.agg(state).first()[0]
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
