"""Orders that bring portfolios from what they hold to the weights that their clubs have set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubfolio.functions.text import clean_ticker
from clubfolio.operators import holdings as hold
from clubfolio.operators.returns import weight_check
from clubfolio.sources.sinks import materialize


def checked_targets(lines: DataFrame) -> DataFrame:
    """(portfolio_id, weight_sum, weights_ok) of every weights file; null and NaN weights add nothing.

    ``lines`` holds portfolio_id, ticker and weight.  Lines without a ticker
    count: their share is meant to stay in cash.
    """
    return weight_check(lines.select("portfolio_id", F.nanvl("weight", F.lit(None).cast("double")).alias("weight")), ["portfolio_id"])


def rebalance_orders(positions: DataFrame, lines: DataFrame, usable: DataFrame, as_of) -> DataFrame:
    """One row for each ticker that a portfolio holds or has a target weight for.

    ``positions`` holds portfolio_id, as_of, ticker and shares.  Portfolios take
    part if they can be valued at each ticker's last close up to ``as_of`` and
    their weights sum to 1.  ``order_value`` is the target's share of the
    portfolio's value less what it holds, above 0 to buy; ``order_shares`` is the
    same in shares.  Both are null without a price or with unknown shares.
    Columns: portfolio_id, ticker, shares, price, target_weight, order_shares,
    order_value.
    """
    weight = F.nanvl("weight", F.lit(None).cast("double"))
    targets = lines.select("portfolio_id", clean_ticker("ticker").alias("ticker"), weight.alias("weight")).filter("ticker <> ''").groupBy(
        "portfolio_id", "ticker").agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("target_weight"))
    wanted = positions.withColumn("held", F.lit(True)).join(targets, ["portfolio_id", "ticker"], "full_outer")
    # Held and wanted tickers are priced together, so the price feed is read once.
    priced = materialize(hold.price_per_ticker(wanted, usable, as_of))
    totals = hold.value_at_own_prices(priced.filter("held")).groupBy("portfolio_id").agg(F.sum("value").alias("total"))
    books = totals.join(checked_targets(lines).filter("weights_ok"), "portfolio_id").select("portfolio_id", "total")
    shares = F.when(F.col("held"), F.col("shares")).otherwise(F.lit(0.0))
    return priced.join(books, "portfolio_id").withColumn("shares", shares).withColumn(
        "target_weight", F.coalesce("target_weight", F.lit(0.0))).withColumn(
        "order_value", F.col("target_weight") * F.col("total") - F.col("shares") * F.col("price")).select(
        "portfolio_id", "ticker", "shares", "price", "target_weight", (F.col("order_value") / F.col("price")).alias("order_shares"), "order_value")
