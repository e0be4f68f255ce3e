"""The monthly factor file as published: a CSV text file with preamble and footer lines.

Lines are read as text.  ``line_no`` follows the file order: Spark reads a
text file in consecutive splits, and ``monotonically_increasing_id`` grows
with the split and the position inside it, so lines are ordered without
gathering the file into one task (numbers are consecutive within a split).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubfolio.operators.factors import FactorFileError
from clubfolio.sources.sinks import path_exists


def read_factor_file(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, value) of every line, line_no increasing in file order; a missing file is an error."""
    if not path_exists(spark, path):
        raise FactorFileError(f"factor file not found at {path}")
    lines = spark.read.text(path)
    return lines.select((F.monotonically_increasing_id() + F.lit(1)).alias("line_no"), F.col("value"))
