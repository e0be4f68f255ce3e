"""Rebalancing orders and the momentum factor on invented rows, and against SQL."""

import datetime as dt

import pytest

from clubfolio.operators import momentum, rebalancing
from clubfolio.sources.tables import MODEL_WEIGHTS, PRICE_BARS

AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def bar(ticker, date, close):
    return (ticker, date, None, None, None, close, 1, AT)


def test_orders_reach_the_target_weights(spark):
    day = dt.date(2024, 5, 31)
    usable = spark.createDataFrame([bar("AAA", day, 10.0), bar("BBB", day, 20.0), bar("CCC", day, 5.0), bar("CCC", dt.date(2024, 6, 2), 9.0)], PRICE_BARS)
    held = spark.createDataFrame(
        [(p, day, t, s) for p, t, s in [
            (1, "AAA", 60.0), (1, "BBB", 20.0), (1, "CCC", None),
            (2, "AAA", 1.0), (3, "AAA", 1.0), (4, "AAA", 1.0), (4, "NOP", 1.0)]],
        "portfolio_id long, as_of date, ticker string, shares double")
    lines = spark.createDataFrame([
        (1, " aaa ", 0.1), (1, "AAA", 0.1), (1, "AAA", float("nan")), (1, "NEW", 0.3), (1, "CCC", 0.2), (1, None, 0.3), (1, "BBB", None),
        (2, "AAA", 100.0),   # typed in percent
        (4, "AAA", 1.0),     # a held ticker has no price
        (5, "AAA", 1.0),     # holds nothing
    ], MODEL_WEIGHTS)
    got = {(r.portfolio_id, r.ticker): tuple(r)[2:] for r in rebalancing.rebalance_orders(held, lines, usable, dt.date(2024, 6, 1)).collect()}
    assert got == {
        (1, "AAA"): (60.0, 10.0, 0.2, -40.0, -400.0),
        (1, "BBB"): (20.0, 20.0, 0.0, -20.0, -400.0),
        (1, "CCC"): (None, 5.0, 0.2, None, None),
        (1, "NEW"): (0.0, None, 0.3, None, None),
    }
    sums = {r.portfolio_id: (r.weight_sum, r.weights_ok) for r in rebalancing.checked_targets(lines).collect()}
    assert sums == {1: (pytest.approx(1.0), True), 2: (100.0, False), 4: (1.0, True), 5: (1.0, True)}


def test_momentum_ranks_by_the_year_before_the_last_two_months(spark):
    month = lambda n: dt.date(2020 + n // 12, n % 12 + 1, 15)
    rows = []
    for i in range(12):
        closes = [10.0] + [10.0 + min(i, 10)] * 11 + [50.0, 50.0 * (1 + i / 100)]  # two tickers share the highest score
        rows += [bar(f"T{i:02}", month(n), c) for n, c in enumerate(closes)]
    rows += [bar("GAP", month(n), 10.0 + 9 * n) for n in range(14) if n != 11]   # no bar two months before
    rows += [bar("NEW", month(n), 10.0 + 9 * n) for n in range(5, 14)]
    usable = spark.createDataFrame(rows, PRICE_BARS)
    got = momentum.momentum_factor(usable).collect()
    assert [tuple(r) for r in got] == [(dt.date(2021, 2, 1), 12, pytest.approx(0.10), pytest.approx(0.01), pytest.approx(0.09))]
    assert momentum.momentum_factor(usable, least=13).isEmpty()
    assert momentum.momentum_factor(usable.limit(0)).isEmpty()


def test_ranks_do_not_depend_on_how_a_month_is_dealt(spark):
    rows = [(dt.date(2020, m, 1), f"T{i:04}", float(i % 7), 0.0) for m in (1, 2) for i in range(1000 * m)]
    ranked = momentum.ranked_by_score(spark.createDataFrame(rows, "month date, ticker string, score double, ret double")).collect()
    for m in (1, 2):
        got = [r.ticker for r in sorted((r for r in ranked if r.month.month == m), key=lambda r: r["rank"])]
        assert got == [t for _, t in sorted((-float(i % 7), f"T{i:04}") for i in range(1000 * m))]
        assert sorted(r["rank"] for r in ranked if r.month.month == m) == list(range(1, 1000 * m + 1))
