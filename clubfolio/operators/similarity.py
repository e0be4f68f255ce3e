"""Pairs of portfolios with nearly equal weights, found over an inverted index of their tickers.

Weights are scaled to length 1, so a cosine is a sum of products.  Tickers are
ordered from the rarest to the most widely held.  Beyond a ticker, two
portfolios can add at most the product of the lengths of what they have left,
so a pair is found at the rarest ticker that both hold, and only if these
lengths allow the threshold.  A widely held ticker is thus looked up only for
portfolios that consist of little else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubfolio.operators.skew import fan_out_join
from clubfolio.sources.sinks import materialize

#: Rounding allowance on lengths and products.
SLACK = 1e-9


def similar_portfolios(holdings: DataFrame, threshold: float) -> DataFrame:
    """(portfolio_a, portfolio_b, cosine, shared_tickers) of pairs whose weights have at least this cosine (above 0).

    ``holdings`` has portfolio_id, ticker and weight (not negative), one row for
    each position.  Null weights count as 0, also among the shared tickers.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    weight = F.coalesce(F.col("weight"), F.lit(0.0))
    lengths = holdings.groupBy("portfolio_id").agg(F.sqrt(F.sum(weight * weight)).alias("length")).filter(F.col("length") > 0)
    held_by = holdings.groupBy("ticker").agg(F.count(F.lit(1)).alias("holders"))
    unit = materialize(holdings.join(lengths, "portfolio_id").join(held_by, "ticker")
                       .select("portfolio_id", "ticker", "holders", (weight / F.col("length")).alias("w")))
    onward = Window.partitionBy("portfolio_id").orderBy("holders", "ticker").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    index = (unit.withColumn("rest", F.sqrt(F.sum(F.col("w") * F.col("w")).over(onward)))
             .filter((F.col("w") > 0) & (F.col("rest") >= threshold - SLACK)).select("portfolio_id", "ticker", "rest"))
    index = materialize(index)
    a, b = [index.select("ticker", F.col("portfolio_id").alias(f"portfolio_{s}"), F.col("rest").alias(f"rest_{s}")) for s in "ab"]
    pairs = materialize(
        fan_out_join(a, b, "ticker", matches=F.count(F.lit(1)))
        .filter((F.col("portfolio_a") < F.col("portfolio_b")) & (F.col("rest_a") * F.col("rest_b") >= threshold - SLACK))
        .select("portfolio_a", "portfolio_b").distinct())
    a, b = [unit.select(F.col("portfolio_id").alias(f"portfolio_{s}"), "ticker", F.col("w").alias(f"w_{s}")) for s in "ab"]
    both = pairs.join(a, "portfolio_a").join(b, ["portfolio_b", "ticker"]).groupBy("portfolio_a", "portfolio_b").agg(
        F.least(F.sum(F.col("w_a") * F.col("w_b")), F.lit(1.0)).alias("cosine"), F.count(F.lit(1)).alias("shared_tickers"))
    return both.filter(F.col("cosine") >= threshold - SLACK / 10)
