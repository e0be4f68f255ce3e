"""A momentum factor: what last year's best tickers earn over its worst, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubfolio.operators import prices as px
from clubfolio.sources.sinks import materialize


def scored_months(series: DataFrame) -> DataFrame:
    """(month, ticker, score, ret) of tickers with a bar in the month, one, two and thirteen months before.

    ``series`` holds each ticker's month-end closes as one array (see
    ``prices.monthly_close_series``), so no bar is joined to another.  The score
    is the growth from thirteen to two months before; the month's own return
    and the one before it stay out of it.
    """
    close = lambda at: F.get("closes", at)
    months = F.transform(F.sequence(F.lit(13), F.size("closes") - 1), lambda i: F.struct(
        (F.col("first_index") + i).alias("m"), (close(i - 2) / close(i - 13) - F.lit(1.0)).alias("score"),
        (close(i) / close(i - 1) - F.lit(1.0)).alias("ret")))
    rows = series.filter(F.size("closes") > 13).select("ticker", F.inline(months))
    return rows.filter(F.col("score").isNotNull() & F.col("ret").isNotNull()).select(
        F.make_date(F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1)).alias("month"), "ticker", "score", "ret")


def ranked_by_score(scored: DataFrame) -> DataFrame:
    """``scored`` with its rank in the month, highest score first and equal scores by ticker, and the month's ``tickers``.

    A month holds the whole market, so it is not ranked in one task: rows are
    dealt to tasks by ranges of the order, numbered there, and moved up by the
    counts of the ranges before.
    """
    order = [F.col("score").desc(), F.col("ticker")]
    dealt = materialize(scored.repartitionByRange("month", *order).withColumn("range", F.spark_partition_id()))
    counts = dealt.groupBy("month", "range").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("month")
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("month", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"), F.sum("n").over(whole).alias("tickers"))
    place = F.row_number().over(Window.partitionBy("month", "range").orderBy(*order))
    return dealt.join(firsts, ["month", "range"]).withColumn("rank", F.col("first") + place).drop("range", "first")


def momentum_factor(usable: DataFrame, least: int = 10) -> DataFrame:
    """Return of the 30 % of tickers with the highest scores less that of the 30 % with the lowest.

    One row for each month with at least ``least`` tickers: month, tickers,
    winners_return, losers_return and momentum, as fractions.  Tickers count alike.
    """
    ranked = ranked_by_score(scored_months(px.monthly_close_series(usable))).filter(F.col("tickers") >= least)
    end = F.floor(F.col("tickers") * 3 / 10)
    return ranked.groupBy("month", "tickers").agg(
        F.avg(F.when(F.col("rank") <= end, F.col("ret"))).alias("winners_return"),
        F.avg(F.when(F.col("rank") > F.col("tickers") - end, F.col("ret"))).alias("losers_return"),
    ).withColumn("momentum", F.col("winners_return") - F.col("losers_return"))
