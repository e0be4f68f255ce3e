"""Loading breaks, resampled intervals, return summaries, mistyped tickers and exposure, against brute force and SQL."""

import datetime as dt
import itertools
import os
import tempfile

import numpy as np
import pytest

from clubfolio.operators import prices as px
from clubfolio.operators import stability, universe
from clubfolio.plans import model, prices
from clubfolio.plans.common import usable_prices

MONTHS = [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(60)]


def regression_rows(rng, n, change=None):
    """Made-up factors and returns, whose loadings change at row ``change``."""
    x = np.column_stack([np.ones(n), rng.normal(0, 0.04, (n, 3))])
    b = np.tile([0.001, 1.0, 0.2, -0.1], (n, 1))
    b[change if change is not None else n:] = [0.01, 0.3, 0.9, 0.4]
    return x, (x * b).sum(axis=1) + rng.normal(0, 0.005, n)


def cost_of(x, y, starts, penalty):
    fit = lambda a, b: float(np.linalg.lstsq(x[a:b], y[a:b], rcond=None)[1].sum())
    edges = [*starts, len(y)]
    return sum(fit(a, b) for a, b in itertools.pairwise(edges)) + (len(starts) - 1) * penalty * fit(0, len(y)) / (len(y) - 4)


@pytest.mark.parametrize("n,change,penalty", [(30, 14, 1.0), (31, None, 0.2), (40, 20, 5.0), (25, 12, 0.0), (11, None, 1.0), (12, None, 1.0)])
def test_segments_cost_the_least(n, change, penalty):
    x, y = regression_rows(np.random.default_rng(n), n, change)
    got = stability.cut_into_segments(x, y, 6 if n > 12 else 12, penalty)
    if n < 12:
        assert got == []
        return
    shortest = 6 if n > 12 else 12
    ways = [[0, *cuts] for k in range(n // shortest) for cuts in itertools.combinations(range(shortest, n - shortest + 1), k)
            if all(b - a >= shortest for a, b in itertools.pairwise([0, *cuts, n]))]
    assert cost_of(x, y, got, penalty) == pytest.approx(min(cost_of(x, y, w, penalty) for w in ways), rel=1e-9)


def frame(spark, books):
    rows = [(p, m, float(b), *map(float, a[1:])) for p, (x, y) in books.items() for m, a, b in zip(MONTHS, x, y, strict=False)]
    return spark.createDataFrame(rows, "portfolio_id long, month date, excess_return double, mkt_rf double, smb double, hml double")


def test_break_is_found_with_the_loadings_of_both_stretches(spark):
    rng = np.random.default_rng(1)
    rows = frame(spark, {1: regression_rows(rng, 60, 25), 2: regression_rows(rng, 60), 3: regression_rows(rng, 11)})
    got = stability.loading_breaks(rows).orderBy("portfolio_id", "first_month").collect()
    assert [(r.portfolio_id, r.first_month, r.last_month, r.n_obs) for r in got] == [
        (1, MONTHS[0], MONTHS[24], 25), (1, MONTHS[25], MONTHS[59], 35), (2, MONTHS[0], MONTHS[59], 60)]
    assert [round(r.b_mkt, 1) for r in got] == [1.0, 0.3, 1.0]


def test_intervals_hold_their_share_of_resamples(spark):
    from clubfolio.operators import regression as reg

    rng = np.random.default_rng(2)
    books = {1: regression_rows(rng, 60), 2: regression_rows(rng, 24), 3: regression_rows(rng, 23)}
    rows = frame(spark, books)
    got = {r.portfolio_id: r for r in stability.alpha_intervals(rows, reg.group_fit(rows, ["portfolio_id"])).collect()}
    assert set(got) == {1, 2}
    for p, r in got.items():
        x, y = books[p]
        fitted = []
        for _ in range(6000):
            at = np.concatenate([(rng.integers(len(y)) + np.arange(6)) % len(y) for _ in range(-(-len(y) // 6))])[:len(y)]
            fitted.append(np.linalg.lstsq(x[at], y[at], rcond=None)[0][0])
        assert 0.015 < np.mean(np.array(fitted) < r.ci_low) < 0.035 and 0.015 < np.mean(np.array(fitted) > r.ci_high) < 0.035
        assert r.alpha == pytest.approx(np.linalg.lstsq(x, y, rcond=None)[0][0])
    alone = rows.filter("portfolio_id = 2").repartition(3)
    again = stability.alpha_intervals(alone, reg.group_fit(alone, ["portfolio_id"])).first()
    assert (again.ci_low, again.ci_high) == (got[2].ci_low, got[2].ci_high)


def test_model_jobs_cover_every_portfolio(spark, data_dir_for):
    d = data_dir_for("sf0.1")
    n = {r.portfolio_id: r["count"] for r in model.regression_input(spark, d).groupBy("portfolio_id").count().collect()}
    breaks = model.loading_breaks(spark, d).groupBy("portfolio_id").sum("n_obs").collect()
    assert {r[0]: r[1] for r in breaks} == {p: c for p, c in n.items() if c >= 12} and len(breaks) > 3
    intervals = model.alpha_bootstrap_intervals(spark, d).collect()
    assert {r.portfolio_id for r in intervals} <= {p for p, c in n.items() if c >= 24} and all(r.ci_low < r.alpha < r.ci_high for r in intervals)


def test_quantiles_come_from_stored_summaries(spark, data_dir_for):
    d, path = data_dir_for("sf0.01"), os.path.join(tempfile.mkdtemp(prefix="clubfolio-quantiles-"), "summaries")
    returns = px.daily_returns(px.clean_closes(usable_prices(spark, d))).cache()
    last = dt.date(2025, 12, 1)
    prices.store_return_summaries(returns.filter(returns.date < last), path)
    before = {f: os.stat(os.path.join(path, f)).st_mtime_ns for f in os.listdir(path) if f.startswith("month=")}
    prices.store_return_summaries(returns.filter(returns.date >= last), path)
    assert len(before) == 84 - 1 and all(os.stat(os.path.join(path, f)).st_mtime_ns == t for f, t in before.items())
    table = returns.toPandas()
    month = np.array([d.year * 12 + d.month for d in table.date])
    for span, rows in ((12, prices.quantiles_from_summaries(spark, path)), (3, prices.quantiles_from_summaries(spark, path, months=3))):
        rows = rows.collect()
        assert len(rows) == 84
        for r in rows:
            at = r.month.year * 12 + r.month.month
            part = table.ret[(month <= at) & (month > at - span)].to_numpy()
            assert r.n_returns == len(part)
            for p in (5, 25, 50, 75, 95):
                assert (part < r[f"p{p:02d}"]).mean() <= p / 100 + 0.01 and (part <= r[f"p{p:02d}"]).mean() >= p / 100 - 0.01


def test_one_slip_away(spark):
    typed = ["ABC", "ACB", "A", "XY", "ABCDE", "GOOD", "AB.C", "ÄB"]
    known = ["GOOD", "ABD", "BAC", "AB", "ABCD", "BCA", "CBA", "B", "YX", "XYZ", "ABDCE", "ABC.", "ABC1", "AÄ", "ÄBB"]
    make = lambda names: spark.createDataFrame([(n,) for n in [*names, names[0]]], "ticker string")
    got = {tuple(r) for r in universe.one_slip_away(make(typed), make(known)).collect()}
    letters = sorted(set("".join(known)))

    def slips(t):
        cuts = [(t[:i], t[i:]) for i in range(len(t) + 1)]
        return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
                | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1})

    assert got == {(t, k) for t in typed if t not in known for k in known if k in slips(t)} and ("XY", "YX") in got
