"""Inputs shared by the named jobs, built lazily from a data folder."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubfolio.functions import as_date
from clubfolio.operators import positions as pos
from clubfolio.operators import prices as px
from clubfolio.operators import universe as uni
from clubfolio.sources import sinks, tables

# Run date used when a job is not given one: the last day of the data's year.
DEFAULT_AS_OF = _dt.date(2025, 12, 31)
# Date range of the clean price table.
DEFAULT_START = _dt.date(2019, 1, 1)
DEFAULT_END = _dt.date(2025, 12, 31)
# Months of price history behind the factor model.
LOOKBACK_MONTHS = 60


def sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows of every sheet export."""
    return pos.clean_sheet_rows(tables.position_sheets(spark, data_dir))


def sheet_status(rows: DataFrame) -> DataFrame:
    """Pass/fail outcome of every export."""
    return pos.export_status(rows)


def current_positions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """latest_positions at ``as_of`` with the valuation date as ``as_of``."""
    rows = sheet_rows(spark, data_dir)
    latest = pos.latest_positions(rows, sheet_status(rows), as_of)
    return sinks.materialize(latest.withColumn("as_of", F.lit(as_date(as_of))))


def usable_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable deliveries of the price feed with cleaned tickers."""
    return px.usable_deliveries(tables.price_bars(spark, data_dir))


def clean_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked tickers with a valid role."""
    return uni.clean_universe(tables.universe_entries(spark, data_dir))
