"""Joins that spread hot keys over several tasks.

Joining positions to a per-ticker calendar (daily closes, month-end bars)
multiplies each position by the ticker's days.  When one ticker is held by
most portfolios, the task that owns it would emit most of the join's output,
and adaptive execution cannot see this because that task's input is small.
``fan_out_join`` estimates the output rows of each key, gives a key one salt
per ``rows_per_task`` of them, hashes each row of the many side to one salt
and replicates the few per-key rows of the other side once per salt.  Only hot
keys are replicated, and only by the factor they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fan_out_join(many: DataFrame, few: DataFrame, key, matches: int | Column, rows_per_task: int = 1_000_000) -> DataFrame:
    """Inner join of ``many`` and ``few`` on ``key`` (a column or list) with hot keys split by salting.

    ``matches`` is about how many rows of ``few`` a row of ``many`` meets: a
    number, or an aggregate over the key's rows of ``many``.
    """
    key = [key] if isinstance(key, str) else list(key)
    matches = matches if isinstance(matches, Column) else F.lit(matches)
    salts = many.groupBy(*key).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) * matches / F.lit(rows_per_task))).cast("int").alias("_salts")
    )
    salted_many = many.join(salts, key).withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in many.columns]), F.col("_salts")).cast("int")
    ).drop("_salts")
    salted_few = few.join(salts, key).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - F.lit(1)))
    ).drop("_salts")
    return salted_many.join(salted_few, [*key, "_salt"]).drop("_salt")
