"""Publishing jobs: cleaned tables, CSV hand-offs and the nightly run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clubfolio.plans.common import DEFAULT_AS_OF
from clubfolio.sources import handoff, sinks, tables


@sinks.temporary_tables()
def write_cleaned_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         as_of=DEFAULT_AS_OF, holdings: DataFrame | None = None) -> DataFrame:
    """Publish clean prices (partitioned by year), holdings and universe; return prices read back.

    ``holdings`` may pass in the holdings that the valuation job has stored.
    Each table is published as a new version and then pointed to, so a
    failed write leaves the previous tables readable.
    """
    from clubfolio.plans.prices import check_unique_bars, clean_daily_prices
    from clubfolio.plans.universe import clean_universe
    from clubfolio.plans.valuation import holdings_valuation

    out_dir = out_dir or tables.new_work_dir(spark, "cleaned")
    prices = sinks.materialize(clean_daily_prices(spark, data_dir))
    check_unique_bars(prices)
    prices_root = os.path.join(out_dir, "prices")
    sinks.publish(prices.withColumn("year", F.year("date")), prices_root, partition_by=["year"])
    sinks.publish(holdings if holdings is not None else holdings_valuation(spark, data_dir, as_of), os.path.join(out_dir, "holdings"))
    sinks.publish(clean_universe(spark, data_dir), os.path.join(out_dir, "universe"))
    return sinks.read_published(spark, prices_root).select(
        "ticker", "date", "open", "high", "low", "close", "volume", "fetched_at",
        F.col("year").cast("int").alias("year"),
    )


@sinks.temporary_tables()
def positions_csv_roundtrip(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write positions and holdings as the jobs hand them on, read both back and join them."""
    from clubfolio.plans.positions import latest_positions
    from clubfolio.plans.valuation import holdings_valuation

    work_dir = work_dir or tables.new_work_dir(spark, "handoff")
    pos_root = os.path.join(work_dir, "positions_latest")
    hold_root = os.path.join(work_dir, "holdings_latest")
    handoff.write_positions(latest_positions(spark, data_dir, as_of), pos_root)
    handoff.write_holdings(holdings_valuation(spark, data_dir, as_of), hold_root)
    positions = handoff.read_positions(spark, pos_root)
    weights = handoff.read_weights(spark, hold_root)
    return positions.join(weights, ["portfolio_id", "ticker"], "left").select(
        "portfolio_id", "ticker", "shares", "name", "sector", "weight"
    )


RUN_SUMMARY = T.StructType([
    T.StructField("step", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("path", T.StringType()),
])


def nightly_portfolio_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the club's whole workload for one date and return what each step wrote.

    Steps, each reading what the previous one handed on: sync sheets into
    snapshots and the latest-positions CSV; value the synced positions into
    the holdings CSV; publish clean prices, holdings and universe; fit every
    portfolio's model from those weights and publish coefficients, fit
    statistics and residual diagnostics; align macro series with the factor
    months; write the dashboard exports.  The summary has one row per table
    written.
    """
    from clubfolio.plans import macro, model, positions, valuation

    out_dir = out_dir or tables.new_work_dir(spark, "nightly")
    summary = []

    def record(step: str, name: str, df: DataFrame, path: str) -> None:
        summary.append((step, name, df.count(), path))

    sync_dir = os.path.join(out_dir, "sync")
    positions.run_position_sync(
        tables.position_sheets(spark, data_dir),
        os.path.join(sync_dir, "snapshots"), os.path.join(sync_dir, "positions_latest"),
        os.path.join(sync_dir, "violations"), as_of=as_of,
    )
    record("sync", "snapshots", sinks.read_snapshot_table(spark, os.path.join(sync_dir, "snapshots")),
           os.path.join(sync_dir, "snapshots"))

    holdings = valuation.run_valuation(
        spark, data_dir, os.path.join(sync_dir, "positions_latest"),
        os.path.join(out_dir, "valuation", "holdings_latest"),
        os.path.join(out_dir, "valuation", "violations"), as_of)
    record("valuation", "holdings", holdings, os.path.join(out_dir, "valuation", "holdings_latest"))

    cleaned = write_cleaned_tables(spark, data_dir, os.path.join(out_dir, "cleaned"), as_of, holdings)
    record("prices", "prices", cleaned, os.path.join(out_dir, "cleaned", "prices"))

    written = model.run_factor_model(spark, data_dir, os.path.join(out_dir, "valuation", "holdings_latest"),
                                     os.path.join(out_dir, "model"), as_of)
    for name, path in written.items():
        record("model", name, sinks.read_published(spark, path), path)
    panel = os.path.join(out_dir, "model", "macro_panel")
    sinks.publish(macro.macro_monthly_panel(spark, data_dir), panel)
    record("model", "macro_panel", sinks.read_published(spark, panel), panel)

    export_dir = os.path.join(out_dir, "exports")
    summary_df = valuation.portfolio_summary_export(spark, data_dir, as_of,
                                                    os.path.join(export_dir, "portfolio_summary"), holdings)
    record("exports", "portfolio_summary", summary_df, os.path.join(export_dir, "portfolio_summary"))
    held = handoff.read_positions(spark, os.path.join(sync_dir, "positions_latest"))
    current = valuation.positions_current_export(spark, data_dir, as_of, os.path.join(export_dir, "positions_current"), holdings, held)
    record("exports", "positions_current", current, os.path.join(export_dir, "positions_current"))
    return spark.createDataFrame(summary, RUN_SUMMARY)
