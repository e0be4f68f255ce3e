"""Trades, realised gains, statements, similar portfolios and least-variance weights on invented rows, and against SQL."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from clubfolio.operators import accounts, optimisation, similarity
from clubfolio.sources.tables import PRICE_BARS


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


@pytest.fixture()
def feed(spark):
    """One ticker at 10 a share, going up by 1 a day from day 5 on; NOP has no price."""
    at = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([("AAA", day(n), None, None, None, 10.0 + max(0, n - 5), 1, at) for n in range(0, 60)], PRICE_BARS)


def snapshots(spark, rows):
    return spark.createDataFrame([(1, day(n), t, s) for n, t, s in rows], "portfolio_id long, as_of date, ticker string, shares double")


def test_sales_use_up_the_oldest_purchases(spark, feed):
    snaps = snapshots(spark, [
        (0, "AAA", 100.0), (0, "NOP", 5.0),
        (10, "AAA", 150.0), (10, "NOP", None),   # a blank cell is no sale
        (20, "AAA", 30.0), (20, "BBB", 1.0),     # NOP is gone
        (30, "BBB", None),                       # all of AAA is gone
        (40, "AAA", 8.0), (40, "BBB", 1.0),
        (50, "AAA", 2.0), (50, "BBB", 1.0),
    ])
    got = {(r.ticker, r.sold_on, r.bought_on): (r.shares, r.cost, r.proceeds, r.gain) for r in accounts.realised_gains(snaps, feed).collect()}
    assert got == {
        ("AAA", day(20), day(0)): (100.0, 1000.0, 2500.0, 1500.0),
        ("AAA", day(20), day(10)): (20.0, 300.0, 500.0, 200.0),
        ("AAA", day(30), day(10)): (30.0, 450.0, 1050.0, 600.0),
        ("AAA", day(50), day(40)): (6.0, 270.0, 330.0, 60.0),
        ("NOP", day(20), day(0)): (5.0, None, None, None),
    }


def test_statement_adds_up(spark, feed):
    snaps = snapshots(spark, [(3, "AAA", 10.0), (12, "AAA", 20.0), (12, "NOP", 4.0), (40, "AAA", 5.0)])
    got = [tuple(r)[1:] for r in accounts.monthly_statements(snaps, feed, day(45)).orderBy("month").collect()]
    # January closes at 35 a share, and the last month on the 45th day at 50.
    assert got == [(day(0), 0.0, 100.0 + 170.0, 700.0 - 270.0, 700.0), (dt.date(2024, 2, 1), 700.0, -15 * 45.0, 250.0 - 700.0 + 675.0, 250.0)]


@pytest.mark.parametrize("threshold", [0.5, 0.9, 1.0])
def test_similar_portfolios_match_all_pairs(spark, threshold):
    rng = random.Random(1)
    books = {i: {"FUND": rng.random() * 9, **{f"T{rng.randrange(30)}": rng.random() for _ in range(rng.randrange(0, 6))}} for i in range(80)}
    books |= {100: {"FUND": 1.0}, 101: {"FUND": 0.2}, 102: {"A": None, "B": 1.0}, 103: {"A": 3.0, "B": 4.0}, 104: {"A": 0.6, "B": 0.8}, 105: {"A": None}}
    frame = spark.createDataFrame([(i, t, w) for i, b in books.items() for t, w in b.items()], "portfolio_id long, ticker string, weight double")
    want = {}
    for a, b in itertools.combinations(books, 2):
        x, y = [{t: w or 0 for t, w in books[i].items()} for i in (a, b)]
        size = np.linalg.norm(list(x.values())) * np.linalg.norm(list(y.values()))
        cosine = sum(x[t] * y[t] for t in x.keys() & y.keys()) / size if size else 0
        if cosine >= threshold - 1e-12:
            want[a, b] = len(x.keys() & y.keys()), pytest.approx(cosine)
    assert want
    got = similarity.similar_portfolios(frame, threshold).collect()
    assert {(r.portfolio_a, r.portfolio_b): (r.shared_tickers, r.cosine) for r in got} == want and max(r.cosine for r in got) <= 1


@pytest.mark.parametrize("months,tickers", [(2, 1), (2, 6), (24, 3), (40, 12), (59, 150), (12, 12)])
def test_no_weights_have_less_variance(months, tickers):
    rng = np.random.default_rng(months * tickers)
    returns = rng.normal(0.01, 0.05, (months, tickers)) + rng.normal(0, 0.04, (months, 1))
    returns[:, -1] = returns[:, 0]
    weights = optimisation.least_variance_weights(returns)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    covariance = np.cov(returns.T, ddof=1).reshape(tickers, tickers)
    variance = weights @ covariance @ weights
    # At the least variance, no ticker covaries less with the portfolio than the portfolio with itself.
    assert (covariance @ weights).min() >= variance - max(1e-3 * variance, 1e-9) / 2


def test_constant_returns_share_the_weight():
    assert optimisation.least_variance_weights(np.full((5, 4), 0.01)).tolist() == [0.25] * 4


def test_minimum_variance_table(spark, data_dir_for):
    from clubfolio.plans import model

    got = model.minimum_variance_weights(spark, data_dir_for("sf0.1")).toPandas()
    books = got.groupby("portfolio_id")
    assert len(books) > 3 and np.allclose(books.weight.sum(), 1, atol=1e-9)
    assert (got.min_variance <= got.current_variance * 1.001 + 1e-9).all() and (books.min_variance.nunique() == 1).all()
