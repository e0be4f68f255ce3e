"""Accounts of portfolios from their dated snapshots: share counts, trades, realised gains and statements.

A portfolio holds a snapshot from its date until its next one.  What changes
between the two is a trade on the later date.  Prices are clean closes on the
latest date up to a day.  Windows run over the snapshots of one portfolio or
of one position, which the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubfolio.functions import as_date, month_start
from clubfolio.operators import prices as px
from clubfolio.sources.sinks import materialize

POSITION = ["portfolio_id", "ticker"]
#: Share counts that differ by less are equal.
LEAST_SHARES = 1e-6


def share_counts(snaps: DataFrame) -> DataFrame:
    """Positions of every snapshot with a known number of shares: (portfolio_id, ticker, as_of, next_as_of, number, shares).

    Null shares mean that nothing changed: the count is that of the snapshot
    before, 0 if the ticker wasn't in it.  ``number`` counts a portfolio's
    snapshots from 1; ``next_as_of`` is null for the last one.
    """
    order = Window.partitionBy("portfolio_id").orderBy("as_of")
    dates = snaps.select("portfolio_id", "as_of").distinct().select(
        "portfolio_id", "as_of", F.lead("as_of").over(order).alias("next_as_of"), F.row_number().over(order).alias("number"))
    run = F.col("number") - F.row_number().over(Window.partitionBy(*POSITION).orderBy("number"))
    known = F.last("shares", ignorenulls=True).over(Window.partitionBy(*POSITION, "run").orderBy("number"))
    return snaps.select(*POSITION, "as_of", "shares").join(dates, ["portfolio_id", "as_of"]).withColumn("run", run).select(
        *POSITION, "as_of", "next_as_of", "number", F.coalesce(known, F.lit(0.0)).alias("shares"))


def trades(counts: DataFrame) -> DataFrame:
    """(portfolio_id, ticker, day, bought): changes of share counts; sales are negative."""
    order = Window.partitionBy(*POSITION).orderBy("number")
    before = F.when(F.lag("number").over(order) == F.col("number") - 1, F.lag("shares").over(order)).otherwise(F.lit(0.0))
    stays = F.coalesce(F.lead("number").over(order) == F.col("number") + 1, F.lit(False))
    change = F.struct(F.col("as_of").alias("day"), (F.col("shares") - before).alias("bought"))
    leaves = F.struct(F.when(~stays, F.col("next_as_of")).alias("day"), (-F.col("shares")).alias("bought"))
    both = counts.select(*POSITION, F.array(change, leaves).alias("both"))
    return both.select(*POSITION, F.explode("both").alias("t")).select(*POSITION, "t.day", "t.bought").filter(
        F.col("day").isNotNull() & (F.col("bought") != 0))


def match_oldest_first(traded: DataFrame) -> DataFrame:
    """(portfolio_id, ticker, sold_on, bought_on, shares): which purchases each sale uses up.

    Purchases fill a line of shares from its start, and so do sales.  Every end
    of a purchase or sale cuts the line, and the piece before a cut belongs to
    the next purchase and the next sale that end at the cut or later.
    """
    is_sale = (F.col("bought") < 0).alias("is_sale")
    upto = F.sum(F.abs("bought")).over(Window.partitionBy(*POSITION, "is_sale").orderBy("day"))
    cuts = traded.select("*", is_sale).withColumn("upto", upto)
    line = Window.partitionBy(*POSITION).orderBy("upto", "is_sale")
    later = line.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    pieces = cuts.select(
        *POSITION, F.first(F.when(F.col("is_sale"), F.col("day")), ignorenulls=True).over(later).alias("sold_on"),
        F.first(F.when(~F.col("is_sale"), F.col("day")), ignorenulls=True).over(later).alias("bought_on"),
        (F.col("upto") - F.lag("upto", 1, 0.0).over(line)).alias("shares"))
    return pieces.filter(F.col("sold_on").isNotNull() & F.col("bought_on").isNotNull() & (F.col("shares") >= LEAST_SHARES))


def _with_price(rows: DataFrame, prices: DataFrame, day: str, name: str) -> DataFrame:
    return rows.join(prices.select("ticker", F.col("day").alias(day), F.col("price").alias(name)), ["ticker", day], "left")


def realised_gains(snaps: DataFrame, usable: DataFrame) -> DataFrame:
    """Cost, proceeds and gain of the shares that each sale takes from each purchase, oldest purchases first.

    What depends on a price that does not exist is null.
    """
    lots = materialize(match_oldest_first(trades(share_counts(snaps))))
    days = lots.select("ticker", F.explode(F.array("bought_on", "sold_on")).alias("day")).distinct()
    prices = materialize(px.closes_on(usable, days))
    priced = _with_price(_with_price(lots, prices, "bought_on", "paid"), prices, "sold_on", "received")
    cost, proceeds = F.col("shares") * F.col("paid"), F.col("shares") * F.col("received")
    return priced.select(*POSITION, "sold_on", "bought_on", "shares", cost.alias("cost"), proceeds.alias("proceeds"),
                         (proceeds - cost).alias("gain"))


def monthly_statements(snaps: DataFrame, usable: DataFrame, as_of) -> DataFrame:
    """Opening value, net purchases, gain and closing value of every portfolio and month up to ``as_of``.

    A month closes on its last day, the last month on ``as_of``.  Purchases are
    what a snapshot's holdings are worth on its date, less what the ones before
    are worth then.  Positions without a price count 0.
    """
    end = F.lit(as_date(as_of))
    counts = share_counts(snaps)
    held_to = F.coalesce(F.date_sub("next_as_of", 1), end)
    months = F.sequence(month_start("as_of"), F.trunc(held_to, "month"), F.expr("INTERVAL 1 MONTH"))
    closing = counts.withColumn("month", F.explode(months)).withColumn("day", F.least(F.last_day("month"), end)).filter(
        F.col("day").between(F.col("as_of"), held_to)).select(*POSITION, "month", "day", F.col("shares").alias("closing"), F.lit(0.0).alias("traded"))
    traded = trades(counts).select(*POSITION, month_start("day").alias("month"), "day", F.lit(0.0).alias("closing"), F.col("bought").alias("traded"))
    rows = materialize(closing.unionByName(traded))
    prices = px.closes_on(usable, rows.select("ticker", "day").distinct())
    price = F.coalesce(F.col("price"), F.lit(0.0))
    values = _with_price(rows, prices, "day", "price").groupBy("portfolio_id", "month").agg(
        F.sum(F.col("closing") * price).alias("closing_value"), F.sum(F.col("traded") * price).alias("net_purchases"))
    opening = F.lag("closing_value", 1, 0.0).over(Window.partitionBy("portfolio_id").orderBy("month"))
    return values.withColumn("opening_value", opening).select(
        "portfolio_id", "month", "opening_value", "net_purchases",
        (F.col("closing_value") - F.col("opening_value") - F.col("net_purchases")).alias("gain"), "closing_value")
