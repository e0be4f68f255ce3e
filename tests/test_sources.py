"""Sources and sinks: sheet CSV exports, factor text files, CSV hand-offs, published tables."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from clubfolio.operators import factors as fac
from clubfolio.plans import model, positions, publish, valuation
from clubfolio.sources import handoff, sheets, sinks, tables
from clubfolio.sources.factor_file import read_factor_file


def scratch():
    return tempfile.mkdtemp(prefix="clubfolio-src-")


def write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_sheet_exports_keep_cells_as_typed(spark):
    folder = scratch()
    # Invented sheet exports: shuffled, padded headers and awkward cells.
    write(os.path.join(folder, "7_100.csv"),
          ' SHARES ,  TICKER,STOCK,NOTES,SECTOR\n'
          '"1,200", aaa ,"Acme, ""The"" Co",,Tech\n'
          ',BBB\t,"Line\nBreak",note,\n')
    write(os.path.join(folder, "7_101.csv"), "TICKER,SHARES\nCCC,5\n")
    found = sheets.read_sheet_exports(spark, folder)
    assert [r.sheet_row for r in found.orderBy("export_id", "sheet_row").collect()] == [2, 3, 2]
    rows = sorted(found.drop("exported_at", "sheet_row").collect(), key=lambda r: (r.export_id, r.TICKER))
    assert [tuple(r) for r in rows] == [
        (7, 100, " aaa ", "1,200", 'Acme, "The" Co', "Tech", None),
        (7, 100, "BBB\t", None, "Line\nBreak", None, "note"),
        (7, 101, "CCC", "5", None, None, None),
    ]


def test_sheet_export_without_shares_is_rejected(spark):
    folder = scratch()
    write(os.path.join(folder, "7_100.csv"), "TICKER,STOCK\nAAA,Acme\n")
    with pytest.raises(sheets.SheetHeaderError):
        sheets.read_sheet_exports(spark, folder)


def test_files_with_own_column_names_lead_to_a_fitted_model(spark):
    # Everything here is invented: two portfolios name their columns differently, one file lacks a mapped column.
    folder, work, data = scratch(), scratch(), scratch()
    first, second = (dt.datetime(2025, 12, 1, hour, tzinfo=dt.timezone.utc) for hour in (9, 10))
    write(os.path.join(folder, sheets.export_file_name(1, 10, first)), " Symbol ,Held,Who\nNA,9,\"Na, \"\"Co\"\" \"\n")
    write(os.path.join(folder, sheets.export_file_name(1, 11, second)), "Held,Symbol,Who\n10,na,\" Na\nCo\"\n30,bbb,\n")
    write(os.path.join(folder, sheets.export_file_name(2, 20, first)), "ticker,n\nAAA,1\n")
    write(os.path.join(folder, sheets.export_file_name(3, 30, first)), "Symbol,held\nAAA,1\n")
    write(os.path.join(folder, sheets.export_file_name(4, 40, first)), "a,b\n")
    mapping = spark.createDataFrame(
        [(1, "Symbol", "Held", "Who", None), (2, "ticker", "n", None, None), (3, "Symbol", "Held", None, None), (4, "a", "b", None, None)],
        "portfolio_id long, ticker string, shares string, name string, sector string")
    snaps = positions.sync_export_files(spark, folder, mapping, work)
    day = dt.date(2025, 12, 1)
    assert sorted(map(tuple, snaps.collect()), key=str) == [
        (1, day, "BBB", 30.0, None, None), (1, day, "NA", 10.0, " Na\nCo", None), (2, day, "AAA", 1.0, None, None)]
    violations = sinks.read_published(spark, os.path.join(work, "violations")).collect()
    assert sorted((r.export_id, r.rule) for r in violations) == [(30, "missing_column"), (40, "empty_sheet")]
    with pytest.raises(sheets.ColumnMappingError):
        sheets.parse_sheet_exports(spark, folder, mapping.withColumn("shares", F.lit(None).cast("string")))

    months = [dt.date(2025 - back // 12, 12 - back % 12, 1) for back in range(24)][::-1]
    rng = np.random.default_rng(3)
    factors = rng.normal(0, 2, (len(months), 3)).round(4)
    lines = [f"{m:%Y%m}," + ",".join(map(str, row)) + ",0.0" for m, row in zip(months, factors)]
    write(os.path.join(folder, "factors.txt.lines"), "\n".join(["Invented", ",Mkt-RF,SMB,HML,RF", *lines, "", "Footer"]))
    # Both tickers follow 0.1 % + 0.5 market + 0.2 size - 0.3 value exactly.
    closes = 100 * np.cumprod(1 + 0.001 + factors @ [0.5, 0.2, -0.3] / 100)
    bars = [(t, m.replace(day=28), None, None, None, float(c) * k, None, second) for t, k in (("NA", 1), ("BBB", 2), ("AAA", 3))
            for m, c in zip(months, closes)]
    spark.createDataFrame(bars, tables.PRICE_BARS).write.parquet(tables.table_path(data, "price_bars"))
    holdings = os.path.join(work, "holdings")
    valuation.run_valuation(spark, data, os.path.join(work, "positions_latest"), holdings)
    fitted = {r.portfolio_id: r for r in model.factor_model_summary(
        spark, data, holdings, os.path.join(folder, "factors.txt.lines")).collect()}
    for row in (fitted[1], fitted[2]):
        assert (row.n_obs, row.first_month, row.last_month, row.status) == (23, months[1], months[-1], "ok")
        assert np.allclose([row.alpha, row.mkt_rf, row.smb, row.hml, row.r2], [0.001, 0.5, 0.2, -0.3, 1], atol=1e-9)
    edited = handoff.read_holdings(spark, holdings).withColumn("weight", F.col("weight") * F.when(F.col("ticker") == "BBB", 2).otherwise(1))
    handoff.write_holdings(edited, holdings + "-edited")
    fitted = {r.portfolio_id: (r.n_obs, r.alpha, r.status) for r in model.factor_model_summary(
        spark, data, holdings + "-edited", os.path.join(folder, "factors.txt.lines")).collect()}
    assert fitted[1] == (0, None, "bad_weights") and fitted[2][2] == "ok"


def test_factor_file_from_text(spark):
    folder = scratch()
    path = os.path.join(folder, "factors.csv")
    write(path, "Invented preamble\n\n,Mkt-RF,SMB,HML,RF\n202401,1.5,-0.5,0.25,0.4\n202402,x,1,1,1\n\nFooter\n")
    lines = read_factor_file(spark, path)
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == list(range(1, 8))
    got = [tuple(r) for r in fac.clean_factors(lines).collect()]
    assert got == [(dt.date(2024, 1, 1), 0.015, -0.005, 0.0025, 0.004)]
    with pytest.raises(fac.FactorFileError):
        read_factor_file(spark, os.path.join(folder, "missing.csv"))


def test_csv_handoff_round_trip(spark):
    folder = scratch()
    # Invented positions with values that CSV files tend to damage.
    rows = [
        (1, dt.date(2025, 1, 2), "NA", 0.1 + 0.2, ' Acme, "A" ', " Tech "),
        (1, dt.date(2025, 1, 2), "BBB", None, "", None),
        (2, dt.date(2025, 1, 3), "CCC", 1e-300, "Multi\nline", "x"),
    ]
    df = spark.createDataFrame(rows, handoff.POSITIONS_SCHEMA)
    handoff.write_positions(df, os.path.join(folder, "p"))
    back = handoff.read_positions(spark, os.path.join(folder, "p"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_handoff_rejects_a_mismatched_header(spark):
    folder = scratch()
    df = spark.createDataFrame([(1, "A")], "portfolio_id long, ticker string")
    sinks.publish(df, os.path.join(folder, "h"), fmt="csv")
    with pytest.raises(Exception):
        handoff.read_holdings(spark, os.path.join(folder, "h")).collect()


def test_failed_publish_leaves_previous_version(spark):
    root = os.path.join(scratch(), "t")
    good = spark.range(3).withColumn("x", F.col("id") * 2)
    sinks.publish(good, root)
    bad = spark.range(3).withColumn("x", F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        sinks.publish(bad, root)
    assert sorted(r.x for r in sinks.read_published(spark, root).collect()) == [0, 2, 4]


def test_stored_result_is_all_that_stays(spark):
    folder = os.path.join(sinks.shared_dir(spark), "clubfolio", "tables")
    before = set(os.listdir(folder)) if os.path.exists(folder) else set()

    @sinks.stored_result
    def inner(n):
        return sinks.materialize(spark.range(n)).filter("id > 0")

    @sinks.stored_result
    def outer():
        return inner(5).crossJoin(sinks.materialize(spark.range(2).toDF("other")))

    assert outer().count() == 8
    assert len(set(os.listdir(folder)) - before) == 1
    with pytest.raises(ZeroDivisionError):
        sinks.stored_result(lambda: sinks.materialize(spark.range(1 // 0)))()
    assert len(set(os.listdir(folder)) - before) == 1
