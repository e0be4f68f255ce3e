"""Streaming jobs: several micro-batches and a restart give the batch results."""

import datetime as _dt
import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from clubfolio.plans import positions, prices
from clubfolio.sources import tables


def land(data_dir, table, folder, parts, first, last, key=None):
    """Copy slices ``first``..``last`` of ``parts`` equal slices of a table into ``folder``."""
    t = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
    if key is not None:
        ids = sorted(set(t.column(key).to_pylist()))
        groups = [ids[i::parts] for i in range(parts)]
    os.makedirs(folder, exist_ok=True)
    for i in range(first, last):
        if key is None:
            size = -(-t.num_rows // parts)
            part = t.slice(i * size, size)
        else:
            part = t.filter(pc.is_in(t.column(key), value_set=pa.array(groups[i])))
        pq.write_table(part, os.path.join(folder, f"{table}-{i:03d}.parquet"))


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="clubfolio-stream-")


def sheet(spark, export_id, hour, cells):
    """An invented export of portfolio 1 on one day."""
    at = _dt.datetime(2025, 5, 5, hour)
    rows = [(export_id, 1, at, i + 2, t, s, None, None, None) for i, (t, s) in enumerate(cells)]
    return spark.createDataFrame(rows, "export_id long, portfolio_id long, exported_at timestamp, sheet_row int, "
                                       "TICKER string, SHARES string, STOCK string, SECTOR string, NOTES string")


def stored_shares(spark, work):
    return {r.ticker: r.shares for r in positions.read_snapshots(spark, os.path.join(work, "snapshots")).collect()}


def test_late_export_of_a_finished_day_is_synced(spark, work):
    morning = sheet(spark, 1, 10, [("AAA", "1"), ("BBB", "2")])
    positions.sync_pending(morning, work)
    positions.sync_pending(morning.unionByName(sheet(spark, 2, 17, [("AAA", "7")])), work)
    assert stored_shares(spark, work) == {"AAA": 7.0}


def test_corrected_export_leaves_no_old_rows(spark, work):
    for cells in ([("AAA", "1"), ("BBB", "2")], [("AAA", "5")]):
        positions.run_position_sync(sheet(spark, 1, 10, cells), os.path.join(work, "snapshots"), os.path.join(work, "latest"))
    assert stored_shares(spark, work) == {"AAA": 5.0}


def test_sync_rerun_replaces_only_its_portfolio_day(spark, data_dir_for, work):
    d = data_dir_for("odd")
    sheets = tables.position_sheets(spark, d)
    snap = os.path.join(work, "snapshots")
    latest = os.path.join(work, "latest")
    positions.run_position_sync(sheets, snap, latest)
    first = spark.read.parquet(snap).select(*positions.SNAPSHOT_COLUMNS).collect()
    positions.run_position_sync(sheets, snap, latest)
    again = spark.read.parquet(snap).select(*positions.SNAPSHOT_COLUMNS).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))


def test_sync_of_only_failing_exports_writes_no_snapshot(spark, work):
    import datetime as dt

    from clubfolio.sources.tables import POSITION_SHEETS

    # Invented export whose only row has junk shares.
    ts = dt.datetime(2025, 1, 2, 12, tzinfo=dt.timezone.utc)
    sheets = spark.createDataFrame([(1, 7, ts, 2, "AAA", "junk", None, None, None)], POSITION_SHEETS)
    snap = os.path.join(work, "snapshots")
    violations = positions.run_position_sync(sheets, snap, os.path.join(work, "latest"))
    assert positions.read_snapshots(spark, snap).count() == 0
    assert [r.rule for r in violations.collect()] == ["junk_shares"]


def test_sync_reports_the_first_rule_an_export_breaks(spark, data_dir_for, work):
    d = data_dir_for("odd")
    every = positions.position_violations(spark, d).toPandas()
    written = positions.sync_run_violations(spark, d, work).toPandas()
    order = ["junk_shares", "empty_sheet", "duplicate_ticker", "negative_shares"]
    first = every.groupby("export_id").rule.agg(lambda rules: min(rules, key=order.index))
    assert len(written) and written.groupby("export_id").rule.first().to_dict() == first.to_dict()
    assert len(written) == (every.rule == every.export_id.map(first)).sum()


def test_daily_price_changes_end_in_the_stored_table(spark, data_dir_for, work):
    d = data_dir_for("odd")
    changes = prices.price_upsert_daily(spark, d).toPandas().sort_values("fetch_date")
    table = prices.price_upsert(spark, d, work).toPandas()
    assert (changes.change == "replaced").any()
    assert (changes.change == "inserted").sum() == len(table)
    last = changes.groupby(["ticker", "date"]).new_close.last()
    assert last.to_dict() == table.set_index(["ticker", "date"]).close.to_dict()
