"""Universe jobs: tracked-ticker lists, their problems and their reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubfolio.functions import clean_ticker
from clubfolio.operators import prices as px
from clubfolio.operators import universe as uni
from clubfolio.plans.common import DEFAULT_AS_OF, clean_universe as _clean_universe
from clubfolio.plans.common import current_positions, usable_prices
from clubfolio.sources import sinks, tables


def clean_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked tickers with a valid role, one row per portfolio, ticker and role."""
    return _clean_universe(spark, data_dir).select("portfolio_id", "ticker", "role", "added_on")


def universe_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank tickers, unknown roles and conflicting roles in the universe lists."""
    return uni.universe_violations(tables.universe_entries(spark, data_dir)).select(
        "portfolio_id", "rule", "ticker", "detail", "rows"
    )


def universe_reconciliation(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tickers held but not tracked as HOLDING, or tracked as HOLDING but not held."""
    held = current_positions(spark, data_dir, as_of)
    return uni.reconcile(held, _clean_universe(spark, data_dir))


def universe_unpriced_tickers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                              days: int = 5) -> DataFrame:
    """Tracked tickers without a usable close in the recent window, with their last date."""
    tracked = _clean_universe(spark, data_dir)
    usable = usable_prices(spark, data_dir)
    recent = usable.filter(F.col("date").isin(px.recent_dates(usable, as_of, days))).select("ticker").distinct()
    last = px.last_close(usable, as_of).select(
        "ticker", F.col("close_date").alias("last_close_date")
    )
    return (
        tracked.join(recent, "ticker", "left_anti")
        .join(last, "ticker", "left")
        .select("portfolio_id", "ticker", "role", "last_close_date")
    )


def mistyped_tickers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tickers that clubs typed and that have no price, with every priced ticker one slip away: portfolio_id, ticker, suggestion.

    Typed are the tickers held now, tracked in the universe lists (whatever
    the role) and named in the weights kept by hand.
    """
    lists = [current_positions(spark, data_dir, as_of), tables.universe_entries(spark, data_dir), tables.model_weights(spark, data_dir)]
    typed = reduce(DataFrame.unionByName, [t.select("portfolio_id", clean_ticker("ticker").alias("ticker")) for t in lists])
    typed = sinks.materialize(typed.filter(F.col("ticker") != "").distinct())
    priced = sinks.materialize(usable_prices(spark, data_dir).select("ticker").distinct())
    return typed.join(uni.one_slip_away(typed, priced), "ticker").select("portfolio_id", "ticker", "suggestion")
