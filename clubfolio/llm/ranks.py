"""Gapless row numbers within a key that may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, keys: list[str], order: list[str], parts: int, name: str = "rank") -> DataFrame:
    """Number the rows of each key from 0 in column ``name``, in a fixed but arbitrary order.

    One window over a key would send all its rows to one task.  Rows are dealt
    by a hash of ``order`` (which identifies a row) into ``parts`` parts of
    their key and numbered there; the counts of the parts before give the
    first number of each part.
    """
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    counts = dealt.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select(*keys, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    inner = Window.partitionBy(*keys, "_part").orderBy(*order)
    return (dealt.join(firsts, [*keys, "_part"])
            .withColumn(name, F.col("_first") + F.row_number().over(inner) - 1)
            .drop("_part", "_first"))
