"""Jobs that update stored tables: they read what is new, repeat safely, and write nothing when they fail."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest

from clubfolio.operators import macro
from clubfolio.operators import regression as reg
from clubfolio.plans import model, positions, prices
from clubfolio.sources import handoff, sinks
from clubfolio.sources.tables import FACTOR_LINES, POSITION_SHEETS, PRICE_BARS


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="clubfolio-updates-")


def export(export_id, portfolio, day, rows, hour=12):
    """Made-up sheet rows of one export."""
    at = dt.datetime.combine(dt.date.fromisoformat(day), dt.time(hour), dt.timezone.utc)
    return [(export_id, portfolio, at, i + 2, t, s, None, None, None) for i, (t, s) in enumerate(rows)]


def test_sync_updates_latest_positions_from_what_is_new(spark, work):
    snap, latest = os.path.join(work, "snapshots"), os.path.join(work, "latest")

    def sync(*exports):
        positions.run_position_sync(spark.createDataFrame([r for e in exports for r in e], POSITION_SHEETS), snap, latest)
        return {(r.portfolio_id, str(r.snapshot_date), r.ticker, r.shares) for r in handoff.read_positions(spark, latest).collect()}

    first = sync(export(1, 1, "2025-01-10", [("AAA", "1")]), export(2, 2, "2025-03-05", [("BBB", "2"), ("CCC", "3")]))
    assert first == {(1, "2025-01-10", "AAA", 1.0), (2, "2025-03-05", "BBB", 2.0), (2, "2025-03-05", "CCC", 3.0)}
    # From here on, a run that opens January's folder fails.
    with open(os.path.join(snap, "month=2025-01-01", "part-broken.parquet"), "w") as broken:
        broken.write("not a Parquet file")
    old = {(1, "2025-01-10", "AAA", 1.0)}
    assert sync(export(3, 2, "2025-03-05", [("BBB", "9")], hour=18), export(4, 3, "2025-04-01", [("DDD", "4")])) == old | {
        (2, "2025-03-05", "BBB", 9.0), (3, "2025-04-01", "DDD", 4.0)}
    # A late export of an earlier day, an earlier one of the same day and a failing one change nothing.
    assert sync(export(5, 2, "2025-02-01", [("OLD", "1")]), export(6, 3, "2025-04-01", [("DDD", "1")], hour=1),
                export(7, 3, "2025-05-01", [("DDD", "n/a")])) == old | {(2, "2025-03-05", "BBB", 9.0), (3, "2025-04-01", "DDD", 4.0)}
    # A corrected export replaces its rows, and a new day its portfolio's.
    assert sync(export(4, 3, "2025-04-01", [("EEE", "5")]), export(8, 2, "2025-06-01", [("FFF", "")])) == old | {
        (2, "2025-06-01", "FFF", None), (3, "2025-04-01", "EEE", 5.0)}


def delivery(ticker, day, close, fetched):
    return ticker, dt.date.fromisoformat(day), None, None, None, close, None, dt.datetime.fromisoformat(fetched).replace(tzinfo=dt.timezone.utc)


def test_a_fetch_day_is_merged_once(spark, work):
    feed = spark.createDataFrame([
        delivery("AAA", "2025-01-02", 1.0, "2025-01-03T08:00"), delivery("BBB", "2025-01-02", 7.0, "2025-01-03T08:00"),
        delivery("aaa ", "2025-01-02", 2.0, "2025-01-04T08:00"), delivery("AAA", "2025-01-02", 3.0, "2025-01-04T09:00"),
        delivery("AAA", "2025-01-03", 4.0, "2025-01-04T08:00"), delivery("BBB", "2025-01-02", float("nan"), "2025-01-04T08:00"),
        delivery("BBB", "2025-01-02", 7.0, "2025-01-05T08:00"),
    ], PRICE_BARS)
    table = os.path.join(work, "prices")

    def merge(day):
        return {(r.ticker, str(r.date), r.change, r.old_close, r.new_close) for r in prices.merge_fetch_day(feed, table, day).collect()}

    assert merge("2025-01-03") == {("AAA", "2025-01-02", "inserted", None, 1.0), ("BBB", "2025-01-02", "inserted", None, 7.0)}
    second = {("AAA", "2025-01-02", "replaced", 1.0, 3.0), ("AAA", "2025-01-03", "inserted", None, 4.0)}
    assert merge("2025-01-04") == second
    assert merge("2025-01-04") == merge("2025-01-03") == set()
    assert merge("2025-01-05") == {("BBB", "2025-01-02", "replaced", 7.0, 7.0)}
    assert {(r.ticker, r.close) for r in sinks.read_price_table(spark, table).collect()} == {("AAA", 3.0), ("AAA", 4.0), ("BBB", 7.0)}


def test_one_fetch_day_agrees_with_all(spark, data_dir_for):
    d = data_dir_for("odd")
    changes = prices.price_upsert_daily(spark, d)
    day = changes.groupBy("fetch_date").count().orderBy("count", "fetch_date").tail(3)[0].fetch_date
    assert prices.price_upsert_daily(spark, d, day).exceptAll(changes.filter(changes.fetch_date == day)).count() == 0
    assert prices.price_upsert_daily(spark, d, day).count() == changes.filter(changes.fetch_date == day).count() > 0


def test_model_without_prices_fails_and_writes_nothing(spark, work):
    data, held, out = [os.path.join(work, n) for n in ("data", "holdings", "model")]
    lines = spark.createDataFrame([(1, ",Mkt-RF,SMB,HML,RF"), (2, "202501,1.0,2.0,3.0,0.1")], FACTOR_LINES)
    lines.write.parquet(os.path.join(data, "factor_lines.parquet"))
    spark.createDataFrame([delivery("OTHER", "2025-01-02", 1.0, "2025-01-03T08:00")], PRICE_BARS).write.parquet(os.path.join(data, "price_bars.parquet"))
    holdings = spark.createDataFrame([(1, dt.date(2025, 12, 31), "AAA", 1.0, 1.0, 1.0, 1.0)], handoff.HOLDINGS_SCHEMA)
    handoff.write_holdings(holdings, held)
    with pytest.raises(model.EmptyPriceHistoryError):
        model.run_factor_model(spark, data, held, out)
    assert not os.path.exists(out)


def test_repeated_bars_are_not_published(spark, data_dir_for, work, monkeypatch):
    clean = prices.clean_daily_prices
    monkeypatch.setattr(prices, "clean_daily_prices", lambda *a: clean(*a).unionByName(clean(*a).limit(1)))
    with pytest.raises(prices.DuplicateBarError):
        prices.clean_price_table(spark, data_dir_for("sf0.001"), work)
    assert not os.path.exists(os.path.join(work, "prices"))


def test_omnibus_of_a_published_example(spark):
    """D'Agostino, Belanger and D'Agostino (1990): 62 values of skewness 1.02 and kurtosis 4.58 give K² = 14.75."""
    z = np.sort(np.random.default_rng(3).normal(size=62))

    def moments(p):
        x = z + p[0] * z**2 + p[1] * z**3
        x = (x - x.mean()) / x.std()
        return np.array([(x**3).mean(), (x**4).mean()]), x

    p = np.array([0.1, 0.01])
    for _ in range(50):
        here = moments(p)[0]
        slope = np.column_stack([(moments(p + step)[0] - here) / 1e-6 for step in np.eye(2) * 1e-6])
        p = p - np.linalg.solve(slope, here - [1.02, 4.58])
    x = moments(p)[1]
    assert np.allclose(moments(p)[0], [1.02, 4.58])
    # Factors that have nothing to do with x leave it as the residuals.
    factors = np.linalg.qr(np.column_stack([np.ones(62), x, np.random.default_rng(4).normal(size=(62, 3))]))[0][:, 2:]
    rows = spark.createDataFrame([(1, i, float(a), *map(float, f)) for i, (a, f) in enumerate(zip(x, factors, strict=True))],
                                 "g int, month int, excess_return double, mkt_rf double, smb double, hml double")
    got = reg.residual_diagnostics(rows, reg.group_fit(rows, ["g"]), ["g"]).first()
    assert got.omnibus == pytest.approx(14.75, abs=0.1) and got.omnibus_p_value == pytest.approx(0.0006, abs=1e-4)


def test_macro_revisions_of_invented_observations(spark):
    day = lambda n: dt.date(2025, 1, n)
    observed = spark.createDataFrame([
        ("A", "2024-12-01", "1.0", day(5)), ("A", "2024-12-01", "1.50", day(9)), ("A", "2024-12-01", "1.2", day(7)),
        ("B", "2024-12-01", "2", day(5)), ("B", "2024-12-01", " 2.0 ", day(6)),
        ("C", "2024-12-01", ".", day(5)), ("C", "2024-12-01", "3", day(6)), ("D", "2024-12-01", "4", day(5)), ("A", "2024-11-01", "4", day(5)),
    ], "series_id string, observation_date string, value string, vintage_date date")
    got = {r.series_id: (r.vintages, r.first_vintage, r.latest_vintage, r.first_value, r.latest_value, r.changed)
           for r in macro.revisions(observed).collect()}
    assert got == {"A": (3, day(5), day(9), "1.0", "1.50", True), "B": (2, day(5), day(6), "2", " 2.0 ", False),
                   "C": (2, day(5), day(6), ".", "3", True)}
