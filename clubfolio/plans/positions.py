"""Position sync jobs: clean, validate and snapshot holdings-sheet exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubfolio.functions import as_date, utc_date
from clubfolio.operators import positions as pos
from clubfolio.operators.holdings import held_tickers
from clubfolio.plans.common import DEFAULT_AS_OF, sheet_rows, sheet_status
from clubfolio.sources import handoff, sinks, tables
from clubfolio.sources.sheets import parse_sheet_exports

SNAPSHOT_COLUMNS = ["portfolio_id", "as_of", "ticker", "shares", "name", "sector"]


def canonicalize_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map, clean and date every export into canonical position rows."""
    rows = sheet_rows(spark, data_dir)
    return pos.canonical_positions(rows, sheet_status(rows))


def position_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule every sheet export breaks."""
    rows = sheet_rows(spark, data_dir)
    return pos.position_violations(rows, sheet_status(rows)).select(
        "export_id", "portfolio_id", "as_of", "rule", "sheet_row", "ticker", "detail"
    )


def sheet_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-export data-quality counts of the raw sheets."""
    return pos.sheet_quality(tables.position_sheets(spark, data_dir))


def daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio and day, the rows of the latest passing export (not written)."""
    rows = sheet_rows(spark, data_dir)
    return pos.snapshots(rows, sheet_status(rows))


def run_position_sync(sheets: DataFrame, snapshot_path: str, latest_path: str,
                      violations_path: str | None = None, as_of=None, unreadable: DataFrame | None = None) -> DataFrame:
    """The sync job over a batch of sheet exports.

    The first rule that each failing export breaks is written, with its rows,
    to ``violations_path`` when it is given; failing exports are never written.
    Passing exports are merged into the snapshot table (a rerun replaces only
    its portfolio-day), and the latest-positions table is replaced as a whole
    with each portfolio's newest passing export, as a CSV file with a header.
    With ``as_of``, exports after that day don't count for it; give such runs a
    latest-positions table of their own.  ``unreadable`` are violations of
    exports whose rows could not be read; they are reported with the others.
    Returns the violations of the failing exports.
    """
    rows = pos.clean_sheet_rows(sheets)
    status = pos.export_status(rows).persist()
    violations = pos.first_violations(pos.position_violations(rows, status), status)
    if unreadable is not None:
        violations = violations.unionByName(unreadable)
    if violations_path:
        sinks.publish(violations, violations_path)
    sinks.merge_snapshots(pos.snapshots(rows, status), snapshot_path)
    handoff.write_positions(_newest_positions(status, snapshot_path, latest_path, as_of), latest_path)
    status.unpersist()
    return violations


def _newest_positions(status: DataFrame, snapshot_path: str, latest_path: str, as_of) -> DataFrame:
    """Each portfolio's newest snapshot, after the exports in ``status`` have been merged into the snapshot table.

    A portfolio without a new export keeps its rows of the latest-positions
    table, and so does one whose new exports are all older.  The others are read
    from the months of their new exports.  Only a first run, or one for a given
    ``as_of``, reads the whole snapshot history.
    """
    spark = status.sparkSession
    stored = read_snapshots(spark, snapshot_path)
    columns = ["portfolio_id", F.col("as_of").alias("snapshot_date"), "ticker", "shares", "name", "sector"]
    if as_of is not None or not sinks.path_exists(spark, os.path.join(latest_path, "_CURRENT")):
        known = stored if as_of is None else stored.filter(F.col("as_of") <= F.lit(as_of))
        newest = known.groupBy("portfolio_id").agg(F.max("as_of").alias("as_of"))
        return stored.join(newest, ["portfolio_id", "as_of"]).select(*columns)
    latest = handoff.read_positions(spark, latest_path)
    dates = latest.groupBy("portfolio_id").agg(F.max("snapshot_date").alias("snapshot_date"))
    new = status.filter("passed").groupBy("portfolio_id").agg(F.max("as_of").alias("as_of")).join(dates, "portfolio_id", "left").filter(
        F.col("snapshot_date").isNull() | (F.col("as_of") >= F.col("snapshot_date"))).select("portfolio_id", "as_of")
    months = [r["month"] for r in new.select(F.trunc("as_of", "month").alias("month")).distinct().collect()]
    fresh = stored.filter(F.col("month").isin(months)).join(new, ["portfolio_id", "as_of"]).select(*columns)
    return latest.join(new, "portfolio_id", "left_anti").unionByName(fresh)


def read_snapshots(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """The stored snapshot table."""
    return sinks.read_snapshot_table(spark, snapshot_path)


def position_sync(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Sync every export: write snapshots and latest positions, return the snapshot table."""
    work_dir = work_dir or tables.new_work_dir(spark, "position_sync")
    snap = os.path.join(work_dir, "snapshots")
    run_position_sync(
        tables.position_sheets(spark, data_dir), snap,
        os.path.join(work_dir, "positions_latest"), os.path.join(work_dir, "violations"),
    )
    return read_snapshots(spark, snap).select(*SNAPSHOT_COLUMNS)


@sinks.temporary_tables()
def sync_export_files(spark: SparkSession, path: str, mapping: DataFrame, work_dir: str) -> DataFrame:
    """Sync the CSV exports under ``path``, whose columns each portfolio names its own way.

    ``mapping`` says what each portfolio calls its columns, see
    ``sources.sheets.parse_sheet_exports``.  An export whose file lacks a mapped
    column fails like one that breaks another rule.  Snapshots, latest positions
    and violations are written to ``work_dir``; returns the snapshot table.
    """
    parsed = sinks.materialize(parse_sheet_exports(spark, path, mapping))
    unreadable = parsed.filter(F.col("rule").isNotNull()).select(
        "export_id", "portfolio_id", utc_date("exported_at").alias("as_of"), "rule", "sheet_row", F.col("TICKER").alias("ticker"), "detail")
    snap = os.path.join(work_dir, "snapshots")
    run_position_sync(parsed.filter(F.col("rule").isNull()), snap, os.path.join(work_dir, "positions_latest"),
                      os.path.join(work_dir, "violations"), unreadable=unreadable)
    return read_snapshots(spark, snap).select(*SNAPSHOT_COLUMNS)


def sync_run_violations(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Why exports failed in one run of the sync job over every export, as the run writes it."""
    work_dir = work_dir or tables.new_work_dir(spark, "sync_run_violations")
    written = os.path.join(work_dir, "violations")
    run_position_sync(tables.position_sheets(spark, data_dir), os.path.join(work_dir, "snapshots"),
                      os.path.join(work_dir, "positions_latest"), written)
    return sinks.read_published(spark, written).select(
        "export_id", "portfolio_id", "as_of", "rule", "sheet_row", "ticker", "detail")


def latest_positions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current positions: each portfolio's newest passing export on or before ``as_of``."""
    rows = sheet_rows(spark, data_dir)
    return pos.latest_positions(rows, sheet_status(rows), as_of)


def latest_positions_table(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the sync job over every export and return the latest-positions table that it writes."""
    work_dir = work_dir or tables.new_work_dir(spark, "latest_positions")
    latest = os.path.join(work_dir, "positions_latest")
    run_position_sync(tables.position_sheets(spark, data_dir), os.path.join(work_dir, "snapshots"), latest,
                      os.path.join(work_dir, "violations"), as_of=as_date(as_of))
    return handoff.read_positions(spark, latest)


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers added, removed or resized between consecutive snapshots."""
    snaps = daily_snapshots(spark, data_dir).select("portfolio_id", "as_of", "ticker", "shares")
    return pos.position_changes(sinks.materialize(snaps))


def security_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One agreed name and sector per ticker, from what all portfolios typed into their sheets."""
    return pos.security_master(daily_snapshots(spark, data_dir))


def approx_ticker_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct portfolios per ticker over all snapshots.

    HyperLogLog sketches (exact in their small-cardinality modes) merge
    map-side, so a ticker held by every portfolio costs one sketch per task.
    """
    snaps = daily_snapshots(spark, data_dir)
    return snaps.groupBy("ticker").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("portfolio_id"), 12)).alias("holders")
    )


@sinks.temporary_tables()
def sync_pending(sheets: DataFrame, work_dir: str, up_to=None) -> None:
    """Sync the exports that no earlier call has finished, of all days up to ``up_to``.

    The exports' snapshots are merged (a portfolio-day is replaced, never
    appended to) and their ids are then added to the progress table.  Progress
    is kept by export, so one that arrives late for a finished day is still
    picked up.  If a run stops between the two writes, the next one merges the
    same exports again, which changes nothing.
    """
    spark = sheets.sparkSession
    progress = os.path.join(work_dir, "progress")
    pending = sheets
    if up_to is not None:
        pending = pending.filter(utc_date("exported_at") <= F.lit(up_to))
    if sinks.path_exists(spark, progress):
        pending = pending.join(spark.read.parquet(progress), "export_id", "left_anti")
    pending = sinks.materialize(pending)
    if pending.isEmpty():
        return
    rows = pos.clean_sheet_rows(pending)
    sinks.merge_snapshots(pos.snapshots(rows, pos.export_status(rows)), os.path.join(work_dir, "snapshots"))
    pending.select("export_id").distinct().write.mode("append").parquet(progress)


def position_sync_restart(spark: SparkSession, data_dir: str, work_dir: str | None = None, stops=None) -> DataFrame:
    """Sync up to each of the days in ``stops``, starting anew each time, then the rest; return the snapshots.

    By default it stops once, half-way between the first and the last export day.
    """
    work_dir = work_dir or tables.new_work_dir(spark, "position_sync_restart")
    sheets = tables.position_sheets(spark, data_dir)
    if stops is None:
        first, last = sheets.agg(F.min(utc_date("exported_at")), F.max(utc_date("exported_at"))).first()
        stops = [] if first is None else [first + (last - first) / 2]
    for day in [*stops, None]:
        sync_pending(sheets, work_dir, day)
    return read_snapshots(spark, os.path.join(work_dir, "snapshots")).select(*SNAPSHOT_COLUMNS)


def sorted_tickers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tickers held now in ascending order, as valuation requests their prices."""
    return held_tickers(latest_positions(spark, data_dir, as_of))
