"""Vendor price feed: usable deliveries, current bars and their profiles.

A delivery is usable when its close is not null, not NaN and above zero
(Spark orders NaN above every number, so NaN is tested explicitly).  For each
ticker and day the usable delivery with the latest fetched_at wins, ties to
the greater close.

Scale notes.  Raw deliveries are skewed: one broad-market ticker is
re-delivered far more than others.  Every reduction over raw rows is
therefore an aggregate with a partial (map-side) step, never a window over
raw rows, so a hot ticker collapses before the shuffle.  After reduction a
ticker has at most one row per trading day, so windows partitioned by ticker
over clean bars are bounded by the calendar, not by the feed volume.
Aggregates are computed before joins to portfolios: month-end and last
closes come from one ``max`` over ``struct(date, fetched_at, close)``, which
picks the last day and its winning delivery in a single pass.
"""

from __future__ import annotations

import bisect
import datetime as _dt
import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubfolio.functions import as_date, clean_ticker, month_index, month_start, utc_date

PRICE_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume", "fetched_at"]
# About how many raw deliveries a task compares; it only sizes tasks.
DELIVERIES_PER_TASK = 250_000


def is_usable(close="close"):
    """True when the close is not null, not NaN and above zero."""
    c = F.col(close)
    return c.isNotNull() & ~F.isnan(c) & (c > F.lit(0.0))


def unusable_reason(close="close"):
    """null_close, nan_close or non_positive_close; null for a usable close."""
    c = F.col(close)
    return (
        F.when(c.isNull(), F.lit("null_close"))
        .when(F.isnan(c), F.lit("nan_close"))
        .when(c <= F.lit(0.0), F.lit("non_positive_close"))
    )


def with_clean_ticker(bars: DataFrame) -> DataFrame:
    """Replace the vendor ticker by its stripped, upper-cased form."""
    return bars.withColumn("ticker", clean_ticker("ticker"))


def usable_deliveries(bars: DataFrame) -> DataFrame:
    """Usable deliveries with cleaned tickers (every raw column kept)."""
    return with_clean_ticker(bars.filter(is_usable()))


def quarantine(bars: DataFrame) -> DataFrame:
    """Deliveries whose close cannot be used, unchanged, with the reason."""
    return bars.filter(~is_usable()).select(*PRICE_COLUMNS, unusable_reason().alias("reason"))


def current_bars(usable: DataFrame) -> DataFrame:
    """One bar per (ticker, date): the winning usable delivery, all its columns."""
    best = F.max(F.struct("fetched_at", "close", "open", "high", "low", "volume")).alias("w")
    return usable.groupBy("ticker", "date").agg(best).select(
        "ticker", "date", "w.open", "w.high", "w.low", "w.close", "w.volume", "w.fetched_at"
    )


def clean_closes(usable: DataFrame) -> DataFrame:
    """(ticker, date, close, fetched_at) of the winning delivery per ticker and day."""
    best = F.max(F.struct("fetched_at", "close")).alias("w")
    return usable.groupBy("ticker", "date").agg(best).select(
        "ticker", "date", "w.close", "w.fetched_at"
    )


def market_days(usable: DataFrame) -> DataFrame:
    """Dates on which any ticker has a usable delivery."""
    return usable.select("date").distinct()


def market_calendar(usable: DataFrame):
    """Market days numbered from 1 in date order, and the market days per year.

    Returns ``(numbered, counts)``: ``numbered`` has (date, year, day_no) and
    ``counts`` is a sorted list of (year, market days).  Days are numbered
    within their year by a window partitioned by year (at most 366 rows
    each) and shifted by the market days of earlier years.  Only the
    per-year counts reach the driver: one number per calendar year.
    """
    days = market_days(usable).withColumn("year", F.year("date"))
    counts = sorted(
        (r["year"], r["n"]) for r in days.groupBy("year").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    w = Window.partitionBy("year").orderBy("date")
    numbered = days.select(
        "date", "year", (days_before(F.col("year"), counts) + F.row_number().over(w)).cast("long").alias("day_no")
    )
    return numbered, counts


def days_before(year, counts) -> "F.Column":
    """Market days in the years before ``year`` (a column), from the per-year counts."""
    out = F.lit(0).cast("long")
    for y, n in counts:
        out = out + F.when(year > F.lit(y), F.lit(n)).otherwise(F.lit(0))
    return out


def recent_dates(usable: DataFrame, as_of, days: int = 5) -> list[_dt.date]:
    """The ``days`` latest market days on or before ``as_of``, newest first.

    Looks back a month first and further only when that holds too few market
    days, so the scan skips older row groups.
    """
    end = as_date(as_of)
    past = usable.filter(F.col("date") <= F.lit(end))
    for start in (end - _dt.timedelta(days=30), end - _dt.timedelta(days=365), None):
        near = past if start is None else past.filter(F.col("date") > F.lit(start))
        latest = market_days(near).orderBy(F.col("date").desc()).limit(days).collect()
        if len(latest) == days:
            break
    return [r["date"] for r in latest]


def recent_date_windows(usable: DataFrame, as_ofs: list[_dt.date], days: int = 5,
                        as_delivered: bool = False) -> list[tuple[_dt.date, _dt.date]]:
    """(as_of, date): the ``days`` latest market days on or before each valuation date.

    With ``as_delivered`` a market day counts only once a usable delivery of it
    had arrived by the valuation date.  One row per market day reaches the
    driver, a calendar-sized list.
    """
    first = F.min(utc_date("fetched_at")).alias("delivered")
    calendar = sorted((r["date"], r["delivered"]) for r in usable.groupBy("date").agg(first).collect())
    market = [date for date, _ in calendar]
    windows = []
    for as_of in as_ofs:
        past = reversed(calendar[:bisect.bisect_right(market, as_of)])
        known = (date for date, delivered in past if not as_delivered or delivered <= as_of)
        windows += [(as_of, date) for date in itertools.islice(known, days)]
    return windows


def last_close(usable: DataFrame, as_of=None) -> DataFrame:
    """Each ticker's last clean close on or before ``as_of`` (all dates when None).

    Columns: ticker, close_date, close, fetched_at.
    """
    if as_of is not None:
        usable = usable.filter(F.col("date") <= F.lit(as_date(as_of)))
    best = F.max(F.struct("date", "fetched_at", "close")).alias("w")
    return usable.groupBy("ticker").agg(best).select(
        "ticker", F.col("w.date").alias("close_date"), "w.close", "w.fetched_at"
    )


def monthly_bars(usable: DataFrame, start=None, end=None) -> DataFrame:
    """Month-end bars: per ticker and month, the clean close on the last date with one.

    Only dates in [start, end] count when they are given.  Columns: ticker,
    month, last_date, close.
    """
    if start is not None:
        usable = usable.filter(F.col("date") >= F.lit(as_date(start)))
    if end is not None:
        usable = usable.filter(F.col("date") <= F.lit(as_date(end)))
    best = F.max(F.struct("date", "fetched_at", "close")).alias("w")
    return usable.groupBy("ticker", month_start("date").alias("month")).agg(best).select(
        "ticker", "month", F.col("w.date").alias("last_date"), "w.close"
    )


def monthly_close_series(usable: DataFrame) -> DataFrame:
    """(ticker, first_index, closes): month-end closes from a ticker's first month to its last, null in months without one.

    ``first_index`` is the first month as ``month_index`` counts it.
    """
    bars = monthly_bars(usable).select("ticker", month_index("month").alias("m"), "close").groupBy("ticker").agg(
        F.min("m").alias("first_index"), F.max("m").alias("last_index"), F.map_from_entries(F.collect_list(F.struct("m", "close"))).alias("by_month"))
    return bars.select("ticker", "first_index", F.transform(
        F.sequence("first_index", "last_index"), lambda m: F.try_element_at("by_month", m)).alias("closes"))


def revisions(usable: DataFrame) -> DataFrame:
    """Bars with two or more distinct usable closes: first and final versions."""
    first = F.min(F.struct("fetched_at", "close")).alias("first")
    final = F.max(F.struct("fetched_at", "close")).alias("final")
    out = usable.groupBy("ticker", "date").agg(
        F.count_distinct("close").alias("versions"), first, final
    )
    return out.filter(F.col("versions") >= 2).select(
        "ticker", "date", "versions",
        F.col("first.close").alias("first_close"),
        F.col("final.close").alias("final_close"),
        F.col("first.fetched_at").alias("first_fetched_at"),
        F.col("final.fetched_at").alias("last_fetched_at"),
        (F.col("final.close") / F.col("first.close")).alias("ratio"),
    )


def coverage(usable: DataFrame) -> DataFrame:
    """How completely each ticker trades between its first and last usable date.

    Market days are numbered once (a calendar-sized table, so it is
    broadcast); a ticker's gaps are differences of consecutive market-day
    numbers over its own days, a window over at most one row per trading day.
    """
    numbered = market_calendar(usable)[0].select("date", "day_no")
    ticker_days = usable.select("ticker", "date").distinct().join(F.broadcast(numbered), "date")
    w = Window.partitionBy("ticker").orderBy("day_no")
    gaps = ticker_days.select(
        "ticker", "date", "day_no",
        (F.col("day_no") - F.lag("day_no").over(w) - F.lit(1)).alias("gap"),
    )
    out = gaps.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        (F.max("day_no") - F.min("day_no") + F.lit(1)).alias("market_days"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap"),
    )
    return out.select(
        "ticker", "first_date", "last_date", "bars",
        F.col("market_days").cast("long").alias("market_days"),
        (F.col("bars") / F.col("market_days")).alias("coverage"),
        F.col("longest_gap").cast("long").alias("longest_gap"),
    )


def stale_spells(closes: DataFrame, days: DataFrame, watched: DataFrame, least: int = 3) -> DataFrame:
    """Runs of ``least`` or more market days on which a watched ticker has no usable close.

    ``closes`` holds (ticker, date) with a usable close, ``days`` the market
    days (date) and ``watched`` (ticker, portfolios).  Returns ticker,
    alert_date (the run's day number ``least``), last_close_date, stale_days,
    resumed_on and portfolios.  Days before a ticker's first close don't count;
    a ticker without any close has one run over all market days.
    """
    numbered, counts = market_calendar(days)
    total = sum(n for _, n in counts)
    numbered = F.broadcast(numbered.select("date", "day_no"))  # one row for each market day
    order = Window.partitionBy("ticker").orderBy("day_no")
    closes = closes.select("ticker", "date").distinct()
    runs = closes.join(numbered, "date").select(
        "ticker", F.col("date").alias("last_close_date"), F.lead("date").over(order).alias("resumed_on"), F.col("day_no").alias("before"),
        (F.coalesce(F.lead("day_no").over(order), F.lit(total + 1)) - F.col("day_no") - 1).alias("stale_days"))
    nothing = F.lit(None).cast("date")
    never = watched.join(closes, "ticker", "left_anti").select(
        "ticker", nothing.alias("last_close_date"), nothing.alias("resumed_on"), F.lit(0).cast("long").alias("before"),
        F.lit(total).cast("long").alias("stale_days"))
    return (runs.unionByName(never).filter(F.col("stale_days") >= least).withColumn("day_no", F.col("before") + least)
            .join(numbered, "day_no").join(watched, "ticker")
            .select("ticker", F.col("date").alias("alert_date"), "last_close_date", "stale_days", "resumed_on", "portfolios"))


def quality_profile(bars: DataFrame) -> DataFrame:
    """Per cleaned ticker: deliveries, broken closes, repeats, revisions, late rows, spellings.

    Nearly every delivery is a group of its own when identical ones are counted,
    so the feed is first dealt by ticker and date to tasks of at most about
    ``DELIVERIES_PER_TASK`` rows, one for each core at least.  A task's memory then stays the same however
    long the feed is, and one shuffle serves both counts below.
    """
    tasks = max(bars.sparkSession.sparkContext.defaultParallelism, -(-bars.count() // DELIVERIES_PER_TASK))
    raw = bars.select(*PRICE_COLUMNS, F.col("ticker").alias("raw_ticker"))
    cleaned = raw.withColumn("ticker", clean_ticker("raw_ticker")).repartition(tasks, "ticker", "date")
    usable = is_usable()
    # Level 1: identical raw deliveries collapse (null equals null, NaN equals NaN).
    level1 = cleaned.groupBy("ticker", "raw_ticker", "date", "open", "high", "low", "close",
                             "volume", "fetched_at").agg(F.count(F.lit(1)).alias("n"))
    flags = level1.select(
        "ticker", "date", "n",
        F.when(usable, F.col("close")).alias("usable_close"),
        F.col("close").isNull().alias("null_close"),
        (F.col("close").isNotNull() & F.isnan("close")).alias("nan_close"),
        (F.col("close").isNotNull() & ~F.isnan("close") & (F.col("close") <= 0)).alias("non_positive"),
        (F.datediff(utc_date("fetched_at"), F.col("date")) > 1).alias("late"),
    )
    # Level 2: per ticker and date (a bar was revised when its usable closes differ).
    level2 = flags.groupBy("ticker", "date").agg(
        F.sum("n").alias("deliveries"),
        F.sum(F.when(F.col("null_close"), F.col("n")).otherwise(0)).alias("null_close"),
        F.sum(F.when(F.col("nan_close"), F.col("n")).otherwise(0)).alias("nan_close"),
        F.sum(F.when(F.col("non_positive"), F.col("n")).otherwise(0)).alias("non_positive_close"),
        F.sum(F.col("n") - F.lit(1)).alias("repeated"),
        F.min("usable_close").alias("least_close"),
        F.max("usable_close").alias("greatest_close"),
        F.sum(F.when(F.col("late"), F.col("n")).otherwise(0)).alias("late"),
    )
    priced = F.when(F.col("least_close").isNotNull(), F.col("date"))
    out = level2.groupBy("ticker").agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("null_close").alias("null_close"),
        F.sum("nan_close").alias("nan_close"),
        F.sum("non_positive_close").alias("non_positive_close"),
        F.sum("repeated").alias("repeated"),
        F.count(F.when(F.col("least_close") < F.col("greatest_close"), F.lit(1))).alias("revised_bars"),
        F.sum("late").alias("late"),
        F.min(priced).alias("first_date"),
        F.max(priced).alias("last_date"),
    )
    spellings = (
        bars.select("ticker").distinct()
        .groupBy(clean_ticker("ticker").alias("ticker")).agg(F.count(F.lit(1)).alias("spellings"))
    )
    out = out.join(spellings, "ticker")
    return out.select(
        "ticker",
        *[F.col(c).cast("long").alias(c) for c in (
            "deliveries", "null_close", "nan_close", "non_positive_close", "repeated",
            "revised_bars", "late")],
        F.col("spellings").cast("long").alias("spellings"),
        "first_date", "last_date",
    )


def daily_returns(closes: DataFrame) -> DataFrame:
    """Close over the ticker's previous date's close minus one, for every date but its first."""
    w = Window.partitionBy("ticker").orderBy("date")
    prev = F.lag("close").over(w)
    return closes.select("ticker", "date", (F.col("close") / prev - F.lit(1.0)).alias("ret")).filter(
        F.col("ret").isNotNull()
    )


def closes_on(usable: DataFrame, wanted: DataFrame) -> DataFrame:
    """(ticker, day, price) for each wanted (ticker, day): the clean close on the latest date up to that day.

    Closes and wanted days are merged into one row per ticker and date, and the
    last close is carried forward, a window bounded by the calendar.  A day
    before the ticker's first close has no row.
    """
    closes = clean_closes(usable.join(wanted.select("ticker").distinct(), "ticker", "left_semi"))
    marks = wanted.select("ticker", F.col("day").alias("date"), F.lit(None).cast("double").alias("close"),
                          F.lit(True).alias("wanted"))
    days = closes.select("ticker", "date", "close", F.lit(False).alias("wanted")).unionByName(marks).groupBy(
        "ticker", "date").agg(F.max("close").alias("close"), F.max("wanted").alias("wanted"))
    carried = F.last("close", ignorenulls=True).over(Window.partitionBy("ticker").orderBy("date"))
    return days.withColumn("price", carried).filter(F.col("wanted") & F.col("price").isNotNull()).select(
        "ticker", F.col("date").alias("day"), "price")
