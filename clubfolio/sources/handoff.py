"""CSV hand-offs between jobs: current positions and holdings.

The sync job writes the latest positions and the valuation job writes the
holdings as CSV files with a header; the valuation and model jobs read them
back.  Reads use declared schemas and never infer types, and a file whose
header does not match its schema is rejected.  Tickers are cleaned again on
read, because a person may edit these files between runs.  Values survive
the round trip: the text ``NA`` stays text, names keep commas, quotes and
surrounding spaces, null and the empty string stay apart, and doubles are
written with enough digits to be read back bit for bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clubfolio.functions import clean_ticker
from clubfolio.sources import sinks

POSITIONS_SCHEMA = T.StructType([
    T.StructField("portfolio_id", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("shares", T.DoubleType()),
    T.StructField("name", T.StringType()),
    T.StructField("sector", T.StringType()),
])

HOLDINGS_SCHEMA = T.StructType([
    T.StructField("portfolio_id", T.LongType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("shares", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
])


def write_positions(positions: DataFrame, root: str) -> str:
    """Replace the latest-positions CSV table."""
    return sinks.publish(positions.select(*POSITIONS_SCHEMA.fieldNames()), root, fmt="csv")


def write_holdings(holdings: DataFrame, root: str) -> str:
    """Replace the holdings CSV table."""
    return sinks.publish(holdings.select(*HOLDINGS_SCHEMA.fieldNames()), root, fmt="csv")


def _read(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    df = sinks.read_published(spark, root, fmt="csv", schema=schema)
    return df.withColumn("ticker", clean_ticker("ticker"))


def read_positions(spark: SparkSession, root: str) -> DataFrame:
    """Current positions as the sync job wrote them, tickers re-cleaned."""
    return _read(spark, root, POSITIONS_SCHEMA)


def read_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Holdings as the valuation job wrote them, tickers re-cleaned."""
    return _read(spark, root, HOLDINGS_SCHEMA)


def read_weights(spark: SparkSession, root: str) -> DataFrame:
    """(portfolio_id, ticker, weight) from the holdings CSV table."""
    return read_holdings(spark, root).select("portfolio_id", "ticker", F.col("weight"))
