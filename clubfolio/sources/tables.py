"""Declared schemas and readers for the raw input tables.

Every input is read with a declared ``StructType`` and never inferred, so a
changed upstream type fails at the scan instead of deep inside a job.  The
readers select no columns themselves: Catalyst prunes the Parquet read schema
to what each job uses and pushes its filters into the scan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSITION_SHEETS = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("portfolio_id", T.LongType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("sheet_row", T.IntegerType()),
    T.StructField("TICKER", T.StringType()),
    T.StructField("SHARES", T.StringType()),
    T.StructField("STOCK", T.StringType()),
    T.StructField("SECTOR", T.StringType()),
    T.StructField("NOTES", T.StringType()),
])

PRICE_BARS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

UNIVERSE_ENTRIES = T.StructType([
    T.StructField("portfolio_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("added_on", T.DateType()),
    T.StructField("comment", T.StringType()),
])

MACRO_OBSERVATIONS = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("observation_date", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("vintage_date", T.DateType()),
])

FACTOR_LINES = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

MODEL_WEIGHTS = T.StructType([
    T.StructField("portfolio_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

SCHEMAS = {
    "position_sheets": POSITION_SHEETS,
    "price_bars": PRICE_BARS,
    "universe_entries": UNIVERSE_ENTRIES,
    "macro_observations": MACRO_OBSERVATIONS,
    "factor_lines": FACTOR_LINES,
    "model_weights": MODEL_WEIGHTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def position_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw position_sheets table."""
    return read_table(spark, data_dir, "position_sheets")


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw price_bars table."""
    return read_table(spark, data_dir, "price_bars")


def universe_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw universe_entries table."""
    return read_table(spark, data_dir, "universe_entries")


def macro_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw macro_observations table."""
    return read_table(spark, data_dir, "macro_observations")


def factor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw factor_lines table."""
    return read_table(spark, data_dir, "factor_lines")


def model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw model_weights table."""
    return read_table(spark, data_dir, "model_weights")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables.

    This is ``spark.checkpoint.dir`` as the session names it.  Jobs that write
    intermediate tables put them here, never in a machine-local folder.  A
    session that names no checkpoint folder falls back to its warehouse
    location, which holds managed tables and is shared storage as well.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_clubfolio_work")
    return path


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job inside the shared folder."""
    return os.path.join(shared_dir(spark), "clubfolio", job, uuid.uuid4().hex)
