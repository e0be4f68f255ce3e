"""Valuation jobs: holdings and weights, their violations, rollups and exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubfolio.functions import as_date, month_start
from clubfolio.operators import accounts
from clubfolio.operators import holdings as hold
from clubfolio.operators import rebalancing
from clubfolio.operators import similarity
from clubfolio.plans.common import DEFAULT_AS_OF, clean_universe, current_positions, usable_prices
from clubfolio.plans.positions import daily_snapshots
from clubfolio.sources import sinks, tables

HOLDINGS_COLUMNS = ["portfolio_id", "as_of", "ticker", "shares", "price", "value", "weight"]


def _priced_common(spark: SparkSession, data_dir: str, as_of, positions: DataFrame | None = None) -> DataFrame:
    if positions is None:
        positions = current_positions(spark, data_dir, as_of)
    positions = positions.select("portfolio_id", "as_of", "ticker", "shares")
    return hold.price_common_date(positions, usable_prices(spark, data_dir), as_of=as_of)


def latest_prices(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Common-date price of every current position."""
    return _priced_common(spark, data_dir, as_of).select("portfolio_id", "ticker", "price_date", "price")


def holdings_valuation(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                       positions: DataFrame | None = None) -> DataFrame:
    """Holdings valued at each portfolio's common price date, with weights.

    ``positions`` may pass in the current positions when the caller already
    has them.
    """
    return sinks.materialize(
        hold.value_positions(_priced_common(spark, data_dir, as_of, positions)).select(*HOLDINGS_COLUMNS)
    )


def valuation_violations(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Why portfolios cannot be valued."""
    return hold.valuation_violations(_priced_common(spark, data_dir, as_of))


def holdings_valuation_per_ticker(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Holdings valued with each ticker's own last close on or before ``as_of``."""
    positions = current_positions(spark, data_dir, as_of).select("portfolio_id", "as_of", "ticker", "shares")
    priced = hold.price_per_ticker(positions, usable_prices(spark, data_dir), as_of)
    return hold.value_at_own_prices(priced).select(
        "portfolio_id", "as_of", "ticker", "shares", "price_date", "price", "value", "weight"
    )


def top_holdings(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Each portfolio's ``k`` largest holdings by weight."""
    return hold.top_holdings(holdings_valuation(spark, data_dir, as_of), k).select(
        "portfolio_id", F.col("rank").cast("int").alias("rank"), "ticker", "shares", "price", "value", "weight"
    )


def _with_sector(holdings: DataFrame, positions: DataFrame, keys) -> DataFrame:
    return holdings.join(positions.select(*keys, "ticker", "sector"), [*keys, "ticker"], "left")


def sector_weights(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weight, value and position count per portfolio and sector."""
    p = current_positions(spark, data_dir, as_of)
    h = holdings_valuation(spark, data_dir, as_of, p)
    return hold.sector_weights(_with_sector(h, p, ["portfolio_id"])).select(
        "portfolio_id", "sector", "positions", "value", "weight"
    )


def portfolio_concentration(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Herfindahl index, effective number of holdings and largest weight of every valued portfolio."""
    return hold.concentration(holdings_valuation(spark, data_dir, as_of))


def ticker_popularity(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Holder count, total value and weights of every held ticker."""
    return hold.ticker_popularity(holdings_valuation_per_ticker(spark, data_dir, as_of))


def _history_priced(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps = daily_snapshots(spark, data_dir).select("portfolio_id", "as_of", "ticker", "shares", "sector")
    snaps = sinks.materialize(snaps)
    return hold.price_common_date(snaps, usable_prices(spark, data_dir))


def holdings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily snapshot valued at its own date."""
    return sinks.materialize(
        hold.value_positions(_history_priced(spark, data_dir)).select(*HOLDINGS_COLUMNS)
    )


def valuation_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past portfolio values as they could be reported then, and as later deliveries have made them."""
    snaps = sinks.materialize(daily_snapshots(spark, data_dir).select("portfolio_id", "as_of", "ticker", "shares"))
    usable = usable_prices(spark, data_dir)
    then, now = [hold.value_positions(hold.price_common_date(snaps, usable, as_delivered=known)) for known in (True, False)]
    return hold.restatements(then, now)


def portfolio_track_record(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Actual performance of each portfolio from the positions it held at the time."""
    snaps = sinks.materialize(daily_snapshots(spark, data_dir).select("portfolio_id", "as_of", "ticker", "shares"))
    return hold.track_record(snaps, usable_prices(spark, data_dir), as_of).select(
        "portfolio_id", "period_start", "period_end", "unpriced", "start_value", "end_value", "growth", "index_value")


def _snapshots_until(spark: SparkSession, data_dir: str, as_of) -> tuple[DataFrame, DataFrame]:
    """(snapshots, usable deliveries) dated on or before ``as_of``."""
    end = F.lit(as_date(as_of))
    snaps = daily_snapshots(spark, data_dir).filter(F.col("as_of") <= end).select("portfolio_id", "as_of", "ticker", "shares")
    return sinks.materialize(snaps), usable_prices(spark, data_dir).filter(F.col("date") <= end)


def realised_gains(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Gains from the shares each portfolio has sold, matched to its oldest purchases first.

    One row per sale and purchase that match: portfolio_id, ticker, sold_on,
    bought_on, shares, cost, proceeds and gain; see ``operators.accounts``.
    """
    return accounts.realised_gains(*_snapshots_until(spark, data_dir, as_of))


def monthly_statements(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Account statement of every portfolio and month, from the positions held at the time."""
    return accounts.monthly_statements(*_snapshots_until(spark, data_dir, as_of), as_of)


def similar_portfolios(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, threshold: float = 0.9) -> DataFrame:
    """Pairs of portfolios that hold nearly the same in nearly the same weights; see ``operators.similarity``."""
    return similarity.similar_portfolios(holdings_valuation_per_ticker(spark, data_dir, as_of), threshold)


def target_weight_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolios whose weights file does not sum to 1 within 1e-6, with the sum; they get no orders."""
    return rebalancing.checked_targets(tables.model_weights(spark, data_dir)).filter(~F.col("weights_ok")).drop("weights_ok")


@sinks.temporary_tables()
def rebalance_orders(spark: SparkSession, data_dir: str, work_dir: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the orders that bring every portfolio to the weights its club has set; return them as stored.

    Portfolios that are left out because their weights do not sum to 1 are
    written beside them; see ``operators.rebalancing``.
    """
    work_dir = work_dir or tables.new_work_dir(spark, "rebalancing")
    positions = current_positions(spark, data_dir, as_of).select("portfolio_id", "as_of", "ticker", "shares")
    orders = rebalancing.rebalance_orders(positions, tables.model_weights(spark, data_dir), usable_prices(spark, data_dir), as_of)
    sinks.publish(target_weight_violations(spark, data_dir), os.path.join(work_dir, "target_weight_violations"))
    sinks.publish(orders, os.path.join(work_dir, "orders"))
    return sinks.read_published(spark, os.path.join(work_dir, "orders"))


def exposure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all clubs together hold, by month, sector and role in the universe; see ``operators.holdings``.

    A month counts each portfolio's last snapshot that can be valued.
    """
    valued = sinks.materialize(hold.value_positions(_history_priced(spark, data_dir)).withColumn("month", month_start("as_of")))
    last = valued.groupBy("portfolio_id", "month").agg(F.max("as_of").alias("as_of"))
    roles = clean_universe(spark, data_dir).groupBy("portfolio_id", "ticker").agg(F.min("role").alias("role"))
    return hold.exposure_rollup(valued.join(last, ["portfolio_id", "month", "as_of"], "left_semi"), roles)


def portfolio_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnover between consecutive valued snapshots of every portfolio."""
    return hold.turnover(holdings_history(spark, data_dir))


def sector_weight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector weights of every portfolio at each snapshot date."""
    valued = hold.value_positions(_history_priced(spark, data_dir))
    return hold.sector_weights(valued, keys=("portfolio_id", "as_of")).select(
        "portfolio_id", "as_of", "sector", "positions", "value", "weight"
    )


def portfolio_daily_values(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily value of the current positions over the whole price history."""
    positions = current_positions(spark, data_dir, as_of)
    return hold.daily_values(positions, usable_prices(spark, data_dir), as_of)


def portfolio_daily_returns(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Day-over-day returns of the current positions' daily value."""
    return hold.daily_returns(portfolio_daily_values(spark, data_dir, as_of))


def portfolio_summary(holdings: DataFrame) -> DataFrame:
    """One line per valued portfolio: value, position count and largest holding."""
    top = F.min(F.when(F.col("weight").isNotNull(), F.struct((-F.col("weight")).alias("nw"), "ticker")))
    out = holdings.groupBy("portfolio_id", "as_of").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("value").alias("total_value"),
        top.alias("top"),
    )
    return out.select(
        "portfolio_id", "as_of", "positions", "total_value",
        F.col("top.ticker").alias("top_ticker"), (-F.col("top.nw")).alias("top_weight"),
    )


@sinks.temporary_tables()
def portfolio_summary_export(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                             export_dir: str | None = None, holdings: DataFrame | None = None) -> DataFrame:
    """Write the dashboard summary as one CSV file with a header; return what was written.

    ``holdings`` may pass in the valued holdings that another job has stored.
    """
    export_dir = export_dir or os.path.join(tables.new_work_dir(spark, "exports"), "portfolio_summary")
    summary = portfolio_summary(holdings if holdings is not None else holdings_valuation(spark, data_dir, as_of))
    sinks.publish(summary, export_dir, fmt="csv", single_file=True)
    return sinks.read_published(spark, export_dir, fmt="csv", schema=summary.schema)


def positions_current(holdings: DataFrame, positions: DataFrame) -> DataFrame:
    """Holdings with name and sector restored from the current positions."""
    return holdings.join(positions.select("portfolio_id", "ticker", "name", "sector"),
                         ["portfolio_id", "ticker"], "left").select(
        "portfolio_id", "as_of", "ticker", "name", "sector", "shares", "price", "value", "weight"
    )


@sinks.temporary_tables()
def positions_current_export(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, export_dir: str | None = None,
                             holdings: DataFrame | None = None, positions: DataFrame | None = None) -> DataFrame:
    """Write current positions with prices and weights as one CSV file; return what was written.

    ``holdings`` and ``positions`` may pass in what other jobs have stored.
    """
    export_dir = export_dir or os.path.join(tables.new_work_dir(spark, "exports"), "positions_current")
    p = positions if positions is not None else current_positions(spark, data_dir, as_of)
    out = positions_current(holdings if holdings is not None else holdings_valuation(spark, data_dir, as_of, p), p)
    sinks.publish(out, export_dir, fmt="csv", single_file=True)
    return sinks.read_published(spark, export_dir, fmt="csv", schema=out.schema)


def holdings_table(spark: SparkSession, data_dir: str, work_dir: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sync all sheets, value the positions written and return the holdings table as stored.

    Portfolios that cannot be valued are written, with the reason, beside it.
    """
    from clubfolio.plans.positions import latest_positions_table

    work_dir = work_dir or tables.new_work_dir(spark, "holdings")
    latest_positions_table(spark, data_dir, work_dir, as_of)
    return run_valuation(spark, data_dir, os.path.join(work_dir, "positions_latest"), os.path.join(work_dir, "holdings_latest"),
                         os.path.join(work_dir, "valuation_violations"), as_of)


@sinks.temporary_tables()
def run_valuation(spark: SparkSession, data_dir: str, positions_root: str, holdings_root: str,
                  violations_root: str | None = None, as_of=DEFAULT_AS_OF, mode: str = "common_date") -> DataFrame:
    """The valuation job over the positions the sync job handed on.

    Reads the latest-positions CSV table (tickers re-cleaned), prices it from
    the price table (``mode`` 'common_date' or 'per_ticker'), writes the
    portfolios that cannot be valued with their rule to ``violations_root``
    and replaces the holdings CSV table.  Returns the holdings written.
    """
    from clubfolio.sources import handoff

    positions = handoff.read_positions(spark, positions_root).withColumn("as_of", F.lit(as_date(as_of)))
    positions = positions.select("portfolio_id", "as_of", "ticker", "shares")
    usable = usable_prices(spark, data_dir)
    if mode == "per_ticker":
        priced = sinks.materialize(hold.price_per_ticker(positions, usable, as_of))
        holdings = hold.value_at_own_prices(priced)
        # Every position is priced on its own date, so there is no common
        # date to miss: the rules start at missing_price.
        rules = priced.withColumn("price_date", F.lit(as_date(as_of)))
    else:
        priced = hold.price_common_date(positions, usable, as_of=as_of)
        holdings = hold.value_positions(priced)
        rules = priced
    if violations_root:
        sinks.publish(hold.valuation_violations(rules), violations_root)
    handoff.write_holdings(holdings.select(*HOLDINGS_COLUMNS), holdings_root)
    return handoff.read_holdings(spark, holdings_root)
