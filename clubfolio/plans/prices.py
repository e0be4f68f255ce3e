"""Price feed jobs: the clean daily price table, its audits and history requests."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clubfolio.functions import as_date, lookback_start, month_start
from clubfolio.operators import prices as px
from clubfolio.plans.common import (
    DEFAULT_AS_OF,
    DEFAULT_END,
    DEFAULT_START,
    LOOKBACK_MONTHS,
    clean_universe,
    current_positions,
    usable_prices,
)
from clubfolio.sources import sinks, tables


class DuplicateBarError(ValueError):
    """The clean price table holds a (ticker, date) twice."""


def clean_daily_prices(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                       end=DEFAULT_END) -> DataFrame:
    """One current bar per tracked ticker and day in [start, end]."""
    tracked = clean_universe(spark, data_dir).select("ticker").distinct()
    usable = usable_prices(spark, data_dir).filter(
        F.col("date").between(F.lit(as_date(start)), F.lit(as_date(end)))
    )
    # Reduce to one bar per ticker and day first (map-side partial aggregation
    # collapses a hot ticker's repeats), then keep the tracked tickers.
    return px.current_bars(usable).join(tracked, "ticker", "left_semi")


def check_unique_bars(bars: DataFrame) -> None:
    """Raise when (ticker, date) repeats; one aggregate, nothing collected but a sample."""
    dup = bars.groupBy("ticker", "date").count().filter(F.col("count") > 1).limit(5).collect()
    if dup:
        raise DuplicateBarError(f"repeated bars: {[(r['ticker'], r['date']) for r in dup]}")


def price_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose close cannot be used, with the reason."""
    return px.quarantine(tables.price_bars(spark, data_dir))


def clean_price_table(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write the clean daily prices once no bar repeats; return the table written."""
    root = os.path.join(work_dir or tables.new_work_dir(spark, "clean_daily_prices"), "prices")
    with sinks.temporary_tables():
        bars = sinks.materialize(clean_daily_prices(spark, data_dir))
        check_unique_bars(bars)
        sinks.publish(bars, root)
    return sinks.read_published(spark, root)


def quarantine_table(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write the deliveries that cannot be used to a table of their own; return it."""
    root = os.path.join(work_dir or tables.new_work_dir(spark, "price_quarantine"), "quarantine")
    sinks.publish(price_quarantine(spark, data_dir), root)
    return sinks.read_published(spark, root)


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose close a later delivery changed."""
    return px.revisions(usable_prices(spark, data_dir))


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How completely each ticker trades between its first and last date."""
    return px.coverage(usable_prices(spark, data_dir))


def price_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ticker data-quality profile of the raw feed."""
    return px.quality_profile(tables.price_bars(spark, data_dir))


def last_close_per_ticker(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each ticker's last usable close on or before ``as_of``."""
    return px.last_close(usable_prices(spark, data_dir), as_of)


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end closes of every ticker in the feed."""
    return px.monthly_bars(usable_prices(spark, data_dir))


def recent_prices(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 5) -> DataFrame:
    """Clean closes of all held tickers over the last ``days`` market days."""
    usable = usable_prices(spark, data_dir)
    held = current_positions(spark, data_dir, as_of).select("ticker").distinct()
    recent = usable.filter(F.col("date").isin(px.recent_dates(usable, as_of, days)))
    return px.clean_closes(recent).join(
        held, "ticker", "left_semi"
    ).select("ticker", "date", "close")


def price_history(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                  months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Clean daily closes of the valued holdings' tickers over the lookback."""
    from clubfolio.plans.valuation import holdings_valuation

    held = holdings_valuation(spark, data_dir, as_of).select("ticker").distinct()
    start = lookback_start(as_of, months)
    usable = usable_prices(spark, data_dir).filter(
        F.col("date").between(F.lit(start), F.lit(as_date(as_of)))
    )
    return px.clean_closes(usable).join(held, "ticker", "left_semi").select("ticker", "date", "close")


def approx_return_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate daily-return percentiles per ticker over the whole feed.

    ``percentile_approx`` keeps a mergeable quantile summary per ticker with
    relative rank error 1/accuracy, combined map-side, so a hot ticker costs
    a fixed-size summary per task.
    """
    closes = px.clean_closes(usable_prices(spark, data_dir))
    rets = px.daily_returns(closes)
    q = F.percentile_approx("ret", [0.01, 0.05, 0.5, 0.95, 0.99], accuracy)
    out = rets.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_returns"), q.alias("q"))
    return out.select(
        "ticker", "n_returns",
        *[F.col("q")[i].alias(name) for i, name in enumerate(["p01", "p05", "p50", "p95", "p99"])],
    )


def store_return_summaries(returns: DataFrame, path: str, accuracy: int = 800) -> None:
    """Write one quantile summary for each month of ``returns`` (date, ret); other months' summaries stay as they are.

    A summary has a bounded size whatever the number of returns, and is built
    before the shuffle.  With ``accuracy`` 800 ranks are off by about 0.3 % of the
    returns.
    """
    summaries = returns.groupBy(month_start("date").alias("month")).agg(
        F.count("ret").alias("n_returns"), F.kll_sketch_agg_double("ret", F.lit(accuracy)).alias("summary"))
    (summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))


def quantiles_from_summaries(spark: SparkSession, path: str, months: int = 12, accuracy: int = 800) -> DataFrame:
    """Quantiles of the returns in the ``months`` calendar months that end with each stored month, without reading prices."""
    stored = spark.read.schema("n_returns long, summary binary, month date").parquet(path)
    ends = F.broadcast(stored.select("month"))  # one row for each month of the feed
    spans = stored.withColumn("month", F.explode(F.sequence("month", F.add_months("month", months - 1), F.expr("INTERVAL 1 MONTH"))))
    merged = spans.join(ends, "month", "left_semi").groupBy("month").agg(
        F.sum("n_returns").alias("n_returns"), F.kll_merge_agg_double("summary", F.lit(accuracy)).alias("summary"))
    return merged.select("month", "n_returns", *[
        F.kll_sketch_get_quantile_double("summary", F.lit(p / 100)).alias(f"p{p:02d}") for p in (5, 25, 50, 75, 95)])


def return_quantile_store(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Market-wide quantiles of daily returns over the twelve months up to each month, from stored monthly summaries.

    Columns: month, n_returns (exact) and the estimates p05, p25, p50, p75, p95.
    """
    path = os.path.join(work_dir or tables.new_work_dir(spark, "return_quantile_store"), "summaries")
    store_return_summaries(px.daily_returns(px.clean_closes(usable_prices(spark, data_dir))), path)
    return quantiles_from_summaries(spark, path)


def _fetched(bars: DataFrame, first=None, last=None) -> DataFrame:
    """Deliveries fetched on the UTC dates ``first`` to ``last``.

    The range is tested on ``fetched_at`` itself, so the scan skips other days'
    row groups.
    """
    def midnight(day):
        return F.lit(_dt.datetime.combine(as_date(day), _dt.time(), _dt.timezone.utc))

    if first is not None:
        bars = bars.filter(F.col("fetched_at") >= midnight(first))
    if last is not None:
        bars = bars.filter(F.col("fetched_at") < midnight(as_date(last) + _dt.timedelta(days=1)))
    return bars


def merge_deliveries(bars: DataFrame, table_path: str, first=None, last=None) -> None:
    """Merge the usable deliveries fetched on the UTC dates ``first`` to ``last`` into the stored price table.

    The merge is a maximum over (fetched_at, close), so replaying a day changes
    nothing and one pass over many days equals a pass for each.
    """
    sinks.merge_price_rows(px.current_bars(px.usable_deliveries(_fetched(bars, first, last))), table_path)


def merge_fetch_day(bars: DataFrame, table_path: str, fetch_date) -> DataFrame:
    """Merge one fetch day's deliveries into the stored price table and return the bars that changed.

    Columns: fetch_date, ticker, date, change ('inserted' or 'replaced'),
    old_close, new_close and fetched_at.  Merging a finished day again changes
    nothing and returns no rows.
    """
    usable = px.current_bars(px.usable_deliveries(_fetched(bars, fetch_date, fetch_date)))
    changes = sinks.price_changes(usable, table_path)
    sinks.merge_price_rows(usable, table_path)
    return changes.select(F.lit(as_date(fetch_date)).alias("fetch_date"), *changes.columns)


def price_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Merge the whole feed into a stored price table: all earlier days at once, then the newest; return the table."""
    from clubfolio.functions import utc_date

    path = os.path.join(work_dir or tables.new_work_dir(spark, "price_upsert"), "prices")
    bars = tables.price_bars(spark, data_dir)
    newest = bars.agg(F.max(utc_date("fetched_at"))).first()[0]
    merge_deliveries(bars, path, last=newest and newest - _dt.timedelta(days=1))
    merge_deliveries(bars, path, first=newest)
    return sinks.read_price_table(spark, path).select(*px.PRICE_COLUMNS)


def price_upsert_daily(spark: SparkSession, data_dir: str, fetch_date=None, table_path: str | None = None) -> DataFrame:
    """The bars that a fetch day's merge into the stored price table inserts or replaces; by default those of every day.

    With ``fetch_date`` that day is merged into the table at ``table_path``, or
    into a new one that holds all earlier days.  Without it, all days are
    compared in one pass: a day's winning delivery of a bar replaces the winner
    of the last earlier day that had one.
    """
    from clubfolio.functions import utc_date

    bars = tables.price_bars(spark, data_dir)
    if fetch_date is not None:
        if table_path is None:
            table_path = os.path.join(tables.new_work_dir(spark, "price_upsert_daily"), "prices")
            merge_deliveries(bars, table_path, last=as_date(fetch_date) - _dt.timedelta(days=1))
        return merge_fetch_day(bars, table_path, fetch_date)
    daily = (px.usable_deliveries(bars).groupBy(utc_date("fetched_at").alias("fetch_date"), "ticker", "date")
             .agg(F.max(F.struct("fetched_at", "close")).alias("w")))
    stored = F.lag("w.close").over(Window.partitionBy("ticker", "date").orderBy("fetch_date"))
    return daily.withColumn("old_close", stored).select(
        "fetch_date", "ticker", "date", F.when(F.col("old_close").isNull(), "inserted").otherwise("replaced").alias("change"),
        "old_close", F.col("w.close").alias("new_close"), F.col("w.fetched_at").alias("fetched_at"))
