"""Valuation of positions: prices, values, weights and their rollups.

Positions carry ``portfolio_id``, ``as_of`` (the valuation date), ``ticker``
and ``shares``.  One call values any number of portfolios, and any number of
valuation dates, so the current holdings and the whole snapshot history use
the same plan.

Common-date pricing: a valuation date's price window is the five latest
market days on or before it.  A portfolio's price date is the latest window
day on which any of its tickers has a clean close, and every position takes
its ticker's close on that one day.

Scale notes.  Market days and valuation dates are calendar-sized lists, which
the driver matches.  Prices are reduced to the window days, one row per ticker
and valuation date, before they meet the positions.  Portfolio totals are aggregates joined back by key rather than
windows over a portfolio, so a very large portfolio never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubfolio.functions import as_date, strip_space, utc_date
from clubfolio.operators import prices as px
from clubfolio.operators.skew import fan_out_join
from clubfolio.sources.sinks import materialize

BOOK = ["portfolio_id", "as_of"]
# About how many days a ticker trades in twenty years; it only sizes tasks.
TRADING_DAYS = 5000


def price_common_date(positions: DataFrame, usable: DataFrame, days: int = 5, as_of=None,
                      as_delivered: bool = False) -> DataFrame:
    """Positions with ``price_date`` (per portfolio and as_of) and ``price``.

    ``price_date`` is null when none of the portfolio's tickers has a close in
    the window; ``price`` is null when the ticker has no close on that day.
    When every position has the same valuation date, pass it as ``as_of``.
    With ``as_delivered`` each valuation date sees only the deliveries that had
    arrived by then.
    """
    if as_of is not None and not as_delivered:
        windows = [(as_date(as_of), date) for date in px.recent_dates(usable, as_of, days)]
    else:
        as_ofs = [r["as_of"] for r in positions.select("as_of").distinct().collect()]
        windows = px.recent_date_windows(usable, as_ofs, days, as_delivered)
    # The window days are literals, so the scan skips the row groups of other days.
    recent = usable.filter(F.col("date").isin(sorted({date for _, date in windows})))
    # At most ``days`` rows for each calendar day, so broadcasting them is safe.
    window = F.broadcast(positions.sparkSession.createDataFrame(windows, "as_of date, date date"))
    if as_delivered:
        best = F.max(F.struct("fetched_at", "close")).alias("w")
        closes = (recent.join(window, "date").filter(utc_date("fetched_at") <= F.col("as_of"))
                  .groupBy("ticker", "date", "as_of").agg(best).withColumn("close", F.col("w.close")))
    else:
        closes = px.clean_closes(recent).join(window, "date")
    quotes = closes.groupBy("ticker", "as_of").agg(
        F.map_from_entries(F.collect_list(F.struct("date", "close"))).alias("quotes"))
    quoted = materialize(positions.join(quotes, ["ticker", "as_of"], "left"))
    price_dates = quoted.groupBy(*BOOK).agg(F.max(F.array_max(F.map_keys("quotes"))).alias("price_date"))
    return quoted.join(price_dates, BOOK).withColumn(
        "price", F.try_element_at("quotes", F.col("price_date"))).drop("quotes")


def price_per_ticker(positions: DataFrame, usable: DataFrame, as_of) -> DataFrame:
    """Positions with each ticker's own last clean close on or before ``as_of``."""
    last = px.last_close(usable, as_of).select(
        "ticker", F.col("close_date").alias("price_date"), F.col("close").alias("price")
    )
    return positions.join(last, "ticker", "left")


def totals(priced: DataFrame) -> DataFrame:
    """Per portfolio and as_of: total of non-null values (0 if none) and rule inputs."""
    value = F.col("shares") * F.col("price")
    return priced.groupBy(*BOOK).agg(
        F.coalesce(F.sum(value), F.lit(0.0)).alias("total"),
        F.count(F.when(F.col("price").isNull(), F.lit(1))).alias("unpriced"),
        F.max(F.col("price_date").isNull().cast("int")).alias("no_prices"),
    )


def value_positions(priced: DataFrame) -> DataFrame:
    """Holdings of the portfolios that can be valued, with value and weight.

    A portfolio with no window close, a position without a price, or a total
    at or below zero gives no rows.  Null shares give null value and weight.
    """
    t = totals(priced).filter(
        (F.col("no_prices") == 0) & (F.col("unpriced") == 0) & (F.col("total") > 0)
    )
    return priced.join(t.select(*BOOK, "total"), BOOK).withColumn(
        "value", F.col("shares") * F.col("price")
    ).withColumn("weight", F.col("value") / F.col("total")).drop("total")


def value_at_own_prices(priced: DataFrame) -> DataFrame:
    """Holdings valued with each position's own price (no common date).

    A portfolio with a position lacking a price, or a total at or below zero,
    gives no rows.  Null shares give null value and weight.
    """
    value = F.col("shares") * F.col("price")
    t = priced.groupBy(*BOOK).agg(
        F.coalesce(F.sum(value), F.lit(0.0)).alias("total"),
        F.count(F.when(F.col("price").isNull(), F.lit(1))).alias("unpriced"),
    ).filter((F.col("unpriced") == 0) & (F.col("total") > 0))
    return priced.join(t.select(*BOOK, "total"), BOOK).withColumn("value", value).withColumn(
        "weight", F.col("value") / F.col("total")
    ).drop("total")


def valuation_violations(priced: DataFrame) -> DataFrame:
    """Why portfolios cannot be valued, checked in order: no_prices, missing_price, non_positive_total."""
    t = totals(priced)
    no_prices = t.filter(F.col("no_prices") == 1).select(
        "portfolio_id", F.lit("no_prices").alias("rule"),
        F.lit(None).cast("string").alias("ticker"), F.lit(None).cast("double").alias("total"),
    )
    missing = (
        priced.join(t.filter(F.col("no_prices") == 0).select(*BOOK), BOOK, "left_semi")
        .filter(F.col("price").isNull())
        .select("portfolio_id", F.lit("missing_price").alias("rule"), "ticker",
                F.lit(None).cast("double").alias("total"))
        .distinct()
    )
    non_positive = t.filter(
        (F.col("no_prices") == 0) & (F.col("unpriced") == 0) & (F.col("total") <= 0)
    ).select("portfolio_id", F.lit("non_positive_total").alias("rule"),
             F.lit(None).cast("string").alias("ticker"), "total")
    return no_prices.unionByName(missing).unionByName(non_positive)


def held_tickers(positions: DataFrame) -> DataFrame:
    """Distinct held tickers in ascending order (a distributed range sort)."""
    return positions.select("ticker").distinct().orderBy("ticker")


def top_holdings(holdings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest weights per portfolio, null weights last, ties by ticker.

    Planned as a group limit, so each map task keeps at most ``k`` rows per
    portfolio before the shuffle.
    """
    w = Window.partitionBy(*BOOK).orderBy(F.col("weight").desc_nulls_last(), F.col("ticker").asc())
    return holdings.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def clean_sector(c="sector"):
    """Sector as grouped: stripped and upper-cased; null or empty becomes null."""
    s = F.upper(strip_space(c))
    return F.when(s != F.lit(""), s)


def sector_weights(holdings_with_sector: DataFrame, keys=("portfolio_id",)) -> DataFrame:
    """Weight, value and position count per portfolio and cleaned sector."""
    return holdings_with_sector.groupBy(*keys, clean_sector("sector").alias("sector")).agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("value").alias("value"),
        F.sum("weight").alias("weight"),
    )


def exposure_rollup(holdings: DataFrame, roles: DataFrame) -> DataFrame:
    """What all portfolios together hold, by month, sector and role, with subtotals and totals.

    ``holdings`` has portfolio_id, month, ticker, sector and value, one snapshot
    for each portfolio and month; ``roles`` (portfolio_id, ticker, role) has one
    role for each.  ``level`` tells subtotals, whose sector or role is null, from
    groups without a sector or role.  Positions are added up for each portfolio
    before they are counted at the four levels.
    """
    base = holdings.join(roles, ["portfolio_id", "ticker"], "left").groupBy(
        "month", "portfolio_id", clean_sector("sector").alias("sector"), "role").agg(
        F.count(F.lit(1)).alias("positions"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("value"))
    month, sector, role = F.col("month"), F.col("sector"), F.col("role")
    sums = base.groupingSets([[month, sector, role], [month, sector], [month, role], [month]], month, sector, role).agg(
        F.grouping_id().alias("left_out"), F.count_distinct("portfolio_id").alias("portfolios"),
        F.sum("positions").alias("positions"), F.sum("value").alias("value"))
    level = F.element_at(F.array(*[F.lit(name) for name in ("sector_role", "sector", "role", "total")]), F.col("left_out").cast("int") + 1)
    total = F.max(F.when(F.col("level") == "total", F.col("value"))).over(Window.partitionBy("month"))
    return sums.withColumn("level", level).select(
        "month", "level", "sector", "role", "portfolios", "positions", "value", F.try_divide("value", total).alias("weight"))


def concentration(holdings: DataFrame) -> DataFrame:
    """Concentration of each portfolio: Herfindahl index of its weights and the
    effective number of holdings (its inverse), from non-null weights."""
    out = holdings.groupBy("portfolio_id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum(F.col("weight") * F.col("weight")).alias("hhi"),
        F.max("weight").alias("max_weight"),
    )
    return out.select(
        "portfolio_id", "positions", "hhi",
        F.try_divide(F.lit(1.0), F.when(F.col("hhi") > 0, F.col("hhi"))).alias("effective_holdings"),
        "max_weight",
    )


def ticker_popularity(holdings: DataFrame) -> DataFrame:
    """How widely each ticker is held: holders, total value, mean and max weight."""
    return holdings.groupBy("ticker").agg(
        F.count_distinct("portfolio_id").alias("portfolios"),
        F.sum("value").alias("total_value"),
        F.avg("weight").alias("mean_weight"),
        F.max("weight").alias("max_weight"),
    )


def daily_values(positions: DataFrame, usable: DataFrame, as_of) -> DataFrame:
    """Daily value of each portfolio on days when every counted position has a close.

    Only positions with non-null shares count; no price is carried forward.
    """
    counted = positions.filter(F.col("shares").isNotNull()).select("portfolio_id", "ticker", "shares")
    n = counted.groupBy("portfolio_id").agg(F.count(F.lit(1)).alias("n"))
    closes = px.clean_closes(usable.filter(F.col("date") <= F.lit(as_date(as_of))))
    # Positions times trading days: spread widely held tickers over several tasks.
    per_day = fan_out_join(counted, closes, "ticker", matches=TRADING_DAYS).groupBy("portfolio_id", "date").agg(
        F.sum(F.col("shares") * F.col("close")).alias("value"),
        F.count(F.lit(1)).alias("positions"),
    )
    return per_day.join(n, "portfolio_id").filter(F.col("positions") == F.col("n")).select(
        "portfolio_id", "date", "value", "positions"
    )


def daily_returns(values: DataFrame) -> DataFrame:
    """Day-over-day portfolio returns; a window over one row per portfolio and day."""
    w = Window.partitionBy("portfolio_id").orderBy("date")
    prev_v = F.lag("value").over(w)
    return values.select(
        "portfolio_id", "date",
        F.lag("date").over(w).alias("previous_date"),
        (F.try_divide(F.col("value"), F.when(prev_v != 0, prev_v)) - F.lit(1.0)).alias("ret"),
    ).filter(F.col("previous_date").isNotNull())


def turnover(history: DataFrame) -> DataFrame:
    """One-way turnover between each valued snapshot and the portfolio's previous one.

    turnover = sum over tickers of |weight now - weight before| / 2, a ticker
    missing on one side counting as weight 0 and null weights as 0.  The
    window numbers one row per portfolio and snapshot date.
    """
    dates = history.select("portfolio_id", "as_of").distinct()
    w = Window.partitionBy("portfolio_id").orderBy("as_of")
    pairs = dates.select("portfolio_id", "as_of", F.lag("as_of").over(w).alias("previous_as_of")).filter(
        F.col("previous_as_of").isNotNull()
    )
    weights = history.groupBy("portfolio_id", "as_of", "ticker").agg(
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight")
    )
    now = pairs.join(weights, ["portfolio_id", "as_of"]).select(
        "portfolio_id", "as_of", "previous_as_of", "ticker", F.col("weight").alias("w_now"))
    before = pairs.join(weights.withColumnRenamed("as_of", "previous_as_of"), ["portfolio_id", "previous_as_of"]).select(
        "portfolio_id", "as_of", "previous_as_of", "ticker", F.col("weight").alias("w_before"))
    both = now.join(before, ["portfolio_id", "as_of", "previous_as_of", "ticker"], "full_outer")
    diff = F.abs(F.coalesce("w_now", F.lit(0.0)) - F.coalesce("w_before", F.lit(0.0)))
    return both.groupBy("portfolio_id", "as_of", "previous_as_of").agg(
        (F.sum(diff) / F.lit(2.0)).alias("turnover"),
        F.count(F.when(F.col("w_before").isNull(), F.lit(1))).alias("added"),
        F.count(F.when(F.col("w_now").isNull(), F.lit(1))).alias("removed"),
    )


def track_record(snaps: DataFrame, usable: DataFrame, as_of) -> DataFrame:
    """What each portfolio's positions earned while it held them, period by period.

    A period runs from one snapshot to the next, the last one to ``as_of``, and
    holds the first snapshot's positions throughout, so trades add no return.
    Positions without a price at the start are counted in ``unpriced`` and left
    out of both values.  ``index_value`` chains the growths; periods that start
    at value 0 have none and are skipped.
    """
    end = F.lit(as_date(as_of))
    order = Window.partitionBy("portfolio_id").orderBy("period_start")
    periods = (
        snaps.select("portfolio_id", F.col("as_of").alias("period_start")).distinct()
        .filter(F.col("period_start") <= end)
        .withColumn("period_end", F.coalesce(F.lead("period_start").over(order), end))
        .filter(F.col("period_start") < F.col("period_end"))
    )
    held = materialize(snaps.withColumnRenamed("as_of", "period_start").join(periods, ["portfolio_id", "period_start"])
                       .select("portfolio_id", "period_start", "period_end", "ticker", "shares"))
    wanted = held.select("ticker", F.explode(F.array("period_start", "period_end")).alias("day")).distinct()
    prices = materialize(px.closes_on(usable.filter(F.col("date") <= end), wanted))
    for side in ("start", "end"):
        held = held.join(prices.select("ticker", F.col("day").alias(f"period_{side}"), F.col("price").alias(f"{side}_price")),
                         ["ticker", f"period_{side}"], "left")
    priced = F.col("start_price").isNotNull()
    values = held.groupBy("portfolio_id", "period_start", "period_end").agg(
        F.count(F.when(~priced, F.lit(1))).alias("unpriced"),
        *[F.coalesce(F.sum(F.when(priced, F.col("shares") * F.col(f"{side}_price"))), F.lit(0.0)).alias(f"{side}_value")
          for side in ("start", "end")],
    ).withColumn("growth", F.try_divide("end_value", "start_value"))
    return values.withColumn("index_value", F.coalesce(F.product("growth").over(order), F.lit(1.0)))


def restatements(then: DataFrame, now: DataFrame) -> DataFrame:
    """Portfolio values as first reported against the same days' values today, from valued holdings."""
    def total(holdings, name):
        return holdings.groupBy(*BOOK).agg(F.sum("value").alias(name))

    return total(then, "value_then").join(total(now, "value_now"), BOOK, "full_outer").filter(
        F.col("value_then").isNotNull() | F.col("value_now").isNotNull()).select(
        *BOOK, "value_then", "value_now", F.try_divide("value_now", "value_then").alias("ratio"))
