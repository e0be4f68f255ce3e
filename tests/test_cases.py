"""Hand-computed cases for cleaning, validation, valuation, returns, factors and regression.

All rows here are small invented inputs built by the tests.
"""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clubfolio.functions import stats
from clubfolio.functions.stats import t_quantile_value
from clubfolio.operators import factors as fac
from clubfolio.operators import holdings as hold
from clubfolio.operators import positions as pos
from clubfolio.operators import prices as px
from clubfolio.operators import regression as reg
from clubfolio.operators import returns as ret
from clubfolio.sources.tables import FACTOR_LINES, POSITION_SHEETS, PRICE_BARS

TS = dt.datetime(2024, 3, 29, 18, 0, tzinfo=dt.timezone.utc)


def sheet(spark, rows, export_id=1, portfolio_id=7, ts=TS):
    data = [(export_id, portfolio_id, ts, i + 2, t, s, n, sec, None) for i, (t, s, n, sec) in enumerate(rows)]
    return spark.createDataFrame(data, POSITION_SHEETS)


def test_cleaning_a_sheet(spark):
    df = sheet(spark, [
        (" aaa ", "1,200", "A Co", "Tech"),
        ("BBB\t", " 50.5 ", "B Co", None),
        ("", "", None, None),
        ("ccc", "0", "C Co", "X"),
        ("DDD", "", "D Co", "Y"),
        ("na", "1e3", "N Co", "Z"),
        (" eee ", "2", "E Co", "Z"),
    ])
    rows = pos.clean_sheet_rows(df)
    got = {r.ticker: r.shares for r in pos.canonical_positions(rows, pos.export_status(rows)).collect()}
    assert got == {"AAA": 1200.0, "BBB": 50.5, "CCC": 0.0, "DDD": None, "NA": 1000.0, "EEE": 2.0}
    status = pos.export_status(rows).collect()[0]
    assert status.passed


def test_a_sheet_without_any_share_count_passes(spark):
    assert pos.export_status(pos.clean_sheet_rows(sheet(spark, [("AAA", "", None, None), ("BBB", None, None, None)]))).first().passed


@pytest.mark.parametrize("cells,rule", [
    ([("AAA", "$5", None, None)], "junk_shares"),
    ([("AAA", "(5)", None, None)], "junk_shares"),
    ([("AAA", "1d", None, None)], "junk_shares"),
    ([("AAA", "1", None, None), ("", "Total", None, None)], "junk_shares"),
    ([("aaa", "1", None, None), (" AAA", "2", None, None)], "duplicate_ticker"),
    ([("AAA", "-1", None, None)], "negative_shares"),
    ([("", "", None, None), (None, None, None, None)], "empty_sheet"),
])
def test_rejected_sheets(spark, cells, rule):
    rows = pos.clean_sheet_rows(sheet(spark, cells))
    status = pos.export_status(rows)
    assert not status.collect()[0].passed
    rules = {r.rule for r in pos.position_violations(rows, status).collect()}
    assert rule in rules
    assert pos.snapshots(rows, status).count() == 0


def test_duplicates_allowed_across_portfolios(spark):
    a = sheet(spark, [("aaa", "1", None, None)], export_id=1, portfolio_id=1)
    b = sheet(spark, [(" AAA", "2", None, None)], export_id=2, portfolio_id=2)
    rows = pos.clean_sheet_rows(a.unionByName(b))
    assert all(r.passed for r in pos.export_status(rows).collect())


def test_latest_passing_export_of_a_day_wins(spark):
    later = TS + dt.timedelta(hours=2)
    a = sheet(spark, [("AAA", "1", None, None)], export_id=1, ts=TS)
    b = sheet(spark, [("AAA", "2", None, None)], export_id=2, ts=later)
    c = sheet(spark, [("AAA", "junk", None, None)], export_id=3, ts=later + dt.timedelta(hours=1))
    rows = pos.clean_sheet_rows(a.unionByName(b).unionByName(c))
    snaps = pos.snapshots(rows, pos.export_status(rows)).collect()
    assert [(r.ticker, r.shares, r.export_id) for r in snaps] == [("AAA", 2.0, 2)]


def prices_df(spark, table):
    fetched = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    data = [(t, d, None, None, None, c, None, fetched) for t, d, c in table]
    return spark.createDataFrame(data, PRICE_BARS)


def valuation_inputs(spark, shares=(10.0, 30.0), bbb_28=10.0):
    as_of = dt.date(2024, 3, 29)
    positions = spark.createDataFrame(
        [(1, as_of, "AAA", shares[0]), (1, as_of, "BBB", shares[1])],
        "portfolio_id long, as_of date, ticker string, shares double",
    )
    bars = prices_df(spark, [
        ("AAA", dt.date(2024, 3, 27), 19.0), ("BBB", dt.date(2024, 3, 27), 9.0),
        ("AAA", dt.date(2024, 3, 28), 20.0), ("BBB", dt.date(2024, 3, 28), bbb_28),
        ("AAA", dt.date(2024, 3, 29), None), ("BBB", dt.date(2024, 3, 29), float("nan")),
    ])
    return positions, px.usable_deliveries(bars), as_of


def test_valuation_common_date(spark):
    positions, usable, _ = valuation_inputs(spark)
    rows = {r.ticker: r for r in hold.value_positions(hold.price_common_date(positions, usable)).collect()}
    assert rows["AAA"].price == 20.0 and rows["BBB"].price == 10.0
    assert math.isclose(rows["AAA"].weight, 0.4) and math.isclose(rows["BBB"].weight, 0.6)
    top = hold.top_holdings(hold.value_positions(hold.price_common_date(positions, usable)), 1).collect()
    assert [r.ticker for r in top] == ["BBB"]


def test_valuation_missing_price_and_per_ticker(spark):
    positions, usable, as_of = valuation_inputs(spark, bbb_28=None)
    priced = hold.price_common_date(positions, usable)
    assert hold.value_positions(priced).count() == 0
    v = {(r.rule, r.ticker) for r in hold.valuation_violations(priced).collect()}
    assert v == {("missing_price", "BBB")}
    per = hold.value_positions(hold.price_per_ticker(positions, usable, as_of).withColumn(
        "price_date", F.coalesce("price_date", F.lit(as_of))))
    w = {r.ticker: r.weight for r in per.collect()}
    assert math.isclose(w["AAA"], 200 / 470) and math.isclose(w["BBB"], 270 / 470)


def test_valuation_allows_shorts_and_rejects_zero_total(spark):
    positions, usable, _ = valuation_inputs(spark, shares=(10.0, -5.0))
    w = {r.ticker: r.weight for r in hold.value_positions(hold.price_common_date(positions, usable)).collect()}
    assert math.isclose(w["AAA"], 4 / 3) and math.isclose(w["BBB"], -1 / 3)
    positions, usable, _ = valuation_inputs(spark, shares=(0.0, 0.0))
    priced = hold.price_common_date(positions, usable)
    assert [r.rule for r in hold.valuation_violations(priced).collect()] == ["non_positive_total"]


def monthly(spark, table, pid=1):
    rows = [(pid, t, dt.date(2024, m, 1), c) for t, m, c in table if c is not None]
    return spark.createDataFrame(rows, "portfolio_id long, ticker string, month date, close double")


def test_returns_numbering_removes_two_months(spark):
    bars = monthly(spark, [
        ("AAA", 1, 100.0), ("BBB", 1, 50.0), ("AAA", 2, 110.0), ("BBB", 2, 45.0),
        ("AAA", 3, 121.0), ("BBB", 3, None), ("AAA", 4, 108.9), ("BBB", 4, 60.0),
        ("AAA", 5, 119.79), ("BBB", 5, 66.0),
    ])
    weights = spark.createDataFrame([(1, "AAA", 0.4), (1, "BBB", 0.6)], "portfolio_id long, ticker string, weight double")
    rets = ret.ticker_returns(bars, ["portfolio_id"])
    got = {r.month.month: r.portfolio_return for r in ret.portfolio_returns(weights, rets, ["portfolio_id"]).collect()}
    assert set(got) == {2, 5}
    assert math.isclose(got[2], -0.02, abs_tol=1e-12) and math.isclose(got[5], 0.10, abs_tol=1e-12)


def test_month_missing_for_all_tickers_is_bridged(spark):
    bars = monthly(spark, [
        ("AAA", 1, 100.0), ("BBB", 1, 50.0), ("AAA", 2, 110.0), ("BBB", 2, 45.0),
        ("AAA", 4, 108.9), ("BBB", 4, 60.0), ("AAA", 5, 119.79), ("BBB", 5, 66.0),
    ])
    other = monthly(spark, [("CCC", 3, 1.0), ("CCC", 4, 1.0)], pid=2)
    weights = spark.createDataFrame([(1, "AAA", 0.4), (1, "BBB", 0.6), (2, "CCC", 1.0)],
                                    "portfolio_id long, ticker string, weight double")
    rets = ret.ticker_returns(bars.unionByName(other), ["portfolio_id"])
    got = {(r.portfolio_id, r.month.month): r.portfolio_return
           for r in ret.portfolio_returns(weights, rets, ["portfolio_id"]).collect()}
    assert math.isclose(got[(1, 4)], 0.4 * -0.01 + 0.6 * (1 / 3), abs_tol=1e-12)


def test_weights_must_sum_to_one(spark):
    bars = monthly(spark, [("AAA", 1, 1.0), ("AAA", 2, 2.0), ("BBB", 1, 1.0), ("BBB", 2, 2.0)])
    weights = spark.createDataFrame([(1, "AAA", 0.4), (1, "BBB", 0.59)], "portfolio_id long, ticker string, weight double")
    rets = ret.ticker_returns(bars, ["portfolio_id"])
    assert ret.portfolio_returns(weights, rets, ["portfolio_id"]).count() == 0
    assert ret.weight_check(weights, ["portfolio_id"]).collect()[0].weights_ok is False


FACTOR_FILE = [
    "Invented factor file, first preamble line",
    "Second preamble line",
    "",
    ",Mkt-RF,SMB,HML,RF",
    "202401,    1.50,   -0.50,    0.25,    0.40",
    "202402,   -2.00,    1.00,    oops,    0.40",
    "202403,    3.00,    0.00,   -1.00,    0.50",
    " 202404,    3.00,    0.00,   -1.00,    0.50",
    "",
    " Annual Factors: January-December",
    ",Mkt-RF,SMB,HML,RF",
    "  2024,   12.00,    2.00,    1.00,    5.00",
    "",
    "Footer line",
]


def factor_lines(spark, lines):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(lines)], FACTOR_LINES)


def test_factor_file(spark):
    lines = factor_lines(spark, FACTOR_FILE)
    got = sorted(tuple(r) for r in fac.clean_factors(lines).collect())
    assert got == [
        (dt.date(2024, 1, 1), 0.015, -0.005, 0.0025, 0.004),
        (dt.date(2024, 3, 1), 0.03, 0.0, -0.01, 0.005),
    ]
    rejects = {r.line_no: r.reason for r in fac.rejected_lines(lines).collect()}
    assert rejects[6] == "bad_field" and rejects[8] == "not_monthly" and len(rejects) == len(FACTOR_FILE) - 2


def test_factor_header_order_is_followed(spark):
    lines = factor_lines(spark, [",SMB,Mkt-RF,RF,HML", "202401,1,2,3,4"])
    r = fac.clean_factors(lines).collect()[0]
    assert (r.smb, r.mkt_rf, r.rf, r.hml) == (0.01, 0.02, 0.03, 0.04)


@pytest.mark.parametrize("line", ["202413,1,2,3,4", "202413,x,2,3,4"])
def test_impossible_month_fails(spark, line):
    lines = factor_lines(spark, [",Mkt-RF,SMB,HML,RF", line])
    with pytest.raises(Exception, match="impossible month"):
        fac.clean_factors(lines).collect()


def test_repeated_month_fails(spark):
    from clubfolio.plans.model import load_factors

    lines = factor_lines(spark, [",Mkt-RF,SMB,HML,RF", "202401,1,2,3,4", "202401,1,2,3,5"])
    with pytest.raises(fac.FactorFileError):
        load_factors(lines)


def planted_rows(spark, n_months=8, pid=1):
    rows = []
    for i in range(n_months):
        s1, s2, s3 = [(-1 if (i >> b) & 1 == 0 else 1) for b in (2, 1, 0)]
        mkt, smb, hml = 0.02 * s1, 0.01 * s2, 0.01 * s3
        y = 0.002 + 1.2 * mkt + 0.5 * smb - 0.3 * hml + 0.001 * s1 * s2 * s3
        rows.append((pid, dt.date(2024, 1 + i, 1), y, mkt, smb, hml))
    return spark.createDataFrame(rows, "portfolio_id long, month date, excess_return double, "
                                       "mkt_rf double, smb double, hml double")


def test_planted_regression(spark):
    rows = planted_rows(spark)
    fits = reg.group_fit(rows, ["portfolio_id"])
    coef = {r.term: r for r in reg.coefficient_table(fits, ["portfolio_id"]).collect()}
    expected = {"alpha": (0.002, 0.0005, 4), "mkt_rf": (1.2, 0.025, 48), "smb": (0.5, 0.05, 10), "hml": (-0.3, 0.05, -6)}
    for term, (b, se, t) in expected.items():
        assert math.isclose(coef[term].coef, b, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(coef[term].std_err, se, rel_tol=1e-9)
        assert math.isclose(coef[term].t_stat, t, rel_tol=1e-9)
        assert coef[term].status == "ok"
    assert math.isclose(coef["alpha"].p_value, 0.016130, rel_tol=1e-4)
    assert math.isclose(t_quantile_value(0.975, 4), 2.776445, rel_tol=1e-6)
    assert math.isclose(coef["alpha"].ci_high - coef["alpha"].coef, 2.776445 * 0.0005, rel_tol=1e-6)
    stats = reg.fit_statistics(fits, ["portfolio_id"]).collect()[0]
    assert stats.n_obs == 8 and stats.df_resid == 4
    assert math.isclose(stats.r2, 610 / 611, rel_tol=1e-9)
    assert math.isclose(stats.f_stat, 2440 / 3, rel_tol=1e-9)
    diag = reg.residual_diagnostics(rows, fits, ["portfolio_id"]).collect()[0]
    assert math.isclose(diag.durbin_watson, 2.5, rel_tol=1e-9)
    assert abs(diag.skew) < 1e-9 and math.isclose(diag.kurtosis, 1.0, rel_tol=1e-9)
    assert math.isclose(diag.jarque_bera, 4 / 3, rel_tol=1e-9)
    assert math.isclose(diag.cond_no, 100.0, rel_tol=1e-6)


def test_regression_matches_numpy(spark):
    rng = np.random.default_rng(7)
    n = 40
    x = rng.normal(0, 0.04, size=(n, 3))
    y = 0.001 + x @ np.array([0.9, -0.2, 0.4]) + rng.normal(0, 0.01, n)
    rows = spark.createDataFrame(
        [(1, dt.date(2020, 1, 1) + dt.timedelta(days=31 * i), float(y[i]), *map(float, x[i])) for i in range(n)],
        "portfolio_id long, month date, excess_return double, mkt_rf double, smb double, hml double",
    )
    X = np.column_stack([np.ones(n), x])
    beta, ssr, *_ = np.linalg.lstsq(X, y, rcond=None)
    s2 = ssr[0] / (n - 4)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
    coef = {r.term: r for r in reg.coefficient_table(reg.group_fit(rows, ["portfolio_id"]), ["portfolio_id"]).collect()}
    for i, term in enumerate(("alpha", "mkt_rf", "smb", "hml")):
        assert math.isclose(coef[term].coef, beta[i], rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(coef[term].std_err, se[i], rel_tol=1e-9)
    # Each statistic from its definition: densities, variances, and the tail of the F distribution by summation.
    fit = reg.fit_statistics(reg.group_fit(rows, ["portfolio_id"]), ["portfolio_id"]).collect()[0]
    residual = y - X @ beta
    log_lik = sum(math.log(math.exp(-r * r / (2 * residual.var())) / math.sqrt(2 * math.pi * residual.var())) for r in residual)
    f_stat = ((y.var() * n - ssr[0]) / 3) / s2
    grid = np.linspace(0, math.sqrt(f_stat), 200_001)
    root = (grid[1:] + grid[:-1]) / 2
    middle = root**2
    log_beta = math.lgamma(1.5) + math.lgamma((n - 4) / 2) - math.lgamma((n - 1) / 2)
    density = np.exp(1.5 * math.log(3 / (n - 4)) - log_beta) * middle**0.5 * (1 + 3 * middle / (n - 4)) ** (-(n - 1) / 2)
    assert math.isclose(fit.adj_r2, 1 - s2 / y.var(ddof=1), rel_tol=1e-9)
    assert math.isclose(fit.f_stat, f_stat, rel_tol=1e-9)
    assert math.isclose(fit.f_p_value, 1 - (density * 2 * root * np.diff(grid)).sum(), abs_tol=1e-6)
    assert math.isclose(fit.log_lik, log_lik, rel_tol=1e-9)
    assert math.isclose(fit.aic, 2 * 4 - 2 * log_lik, rel_tol=1e-9)
    assert math.isclose(fit.bic, 4 * math.log(n) - 2 * log_lik, rel_tol=1e-9)
    ev = np.linalg.eigvalsh(X.T @ X)
    diag = reg.residual_diagnostics(rows, reg.group_fit(rows, ["portfolio_id"]), ["portfolio_id"]).collect()[0]
    assert math.isclose(diag.cond_no, math.sqrt(ev[-1] / ev[0]), rel_tol=1e-9)


def test_insufficient_and_collinear(spark):
    four = planted_rows(spark, 4)
    assert {r.status for r in reg.coefficient_table(reg.group_fit(four, ["portfolio_id"]), ["portfolio_id"]).collect()} \
        == {"insufficient_data"}
    same = planted_rows(spark).withColumn("hml", F.col("smb"))
    rows = reg.coefficient_table(reg.group_fit(same, ["portfolio_id"]), ["portfolio_id"]).collect()
    assert {r.status for r in rows} == {"collinear"} and all(r.coef is None for r in rows)


def test_portfolio_alone_equals_in_batch(spark):
    a = planted_rows(spark, 8, pid=1)
    rng = np.random.default_rng(3)
    b = spark.createDataFrame(
        [(2, dt.date(2024, 1 + i, 1), *map(float, rng.normal(0, 0.02, 4))) for i in range(10)],
        a.schema)
    alone = {r.term: r.coef for r in reg.coefficient_table(reg.group_fit(a, ["portfolio_id"]), ["portfolio_id"], False).collect()}
    batch = {r.term: r.coef for r in reg.coefficient_table(reg.group_fit(a.unionByName(b), ["portfolio_id"]),
                                                          ["portfolio_id"], False).collect() if r.portfolio_id == 1}
    assert alone == pytest.approx(batch, rel=1e-12, abs=1e-15)


def test_mapping_is_checked(spark):
    df = sheet(spark, [("AAA", "1", "A", "S")])
    with pytest.raises(pos.SheetMappingError):
        pos.clean_sheet_rows(df, {"ticker": "TICKER"})
    with pytest.raises(pos.SheetMappingError):
        pos.clean_sheet_rows(df, {"ticker": "Ticker", "shares": "SHARES"})
    with pytest.raises(pos.SheetMappingError):
        pos.clean_sheet_rows(df, {"ticker": "TICKER", "shares": "SHARES", "sector": "SECTORS"})
    rows = pos.clean_sheet_rows(df, {"ticker": "TICKER", "shares": "SHARES"}).collect()
    assert rows[0].name is None and rows[0].ticker == "AAA"


def test_t_quantile_column(spark):
    from clubfolio.functions.stats import t_975

    dfs = [1, 2, 3, 4, 30, 99, 100, 101, 150, 400]
    got = spark.createDataFrame([(d,) for d in dfs], "df long").select("df", t_975(F.col("df")).alias("t")).collect()
    for r in got:
        assert math.isclose(r.t, t_quantile_value(0.975, r.df), rel_tol=1e-10)
    assert math.isclose(dict((r.df, r.t) for r in got)[1], 12.706204736174703, rel_tol=1e-12)


def test_held_tickers_sorted(spark):
    positions, _, _ = valuation_inputs(spark)
    extra = spark.createDataFrame([(2, dt.date(2024, 3, 29), "AAA", 1.0)], positions.schema)
    assert [r.ticker for r in hold.held_tickers(positions.unionByName(extra)).collect()] == ["AAA", "BBB"]


def test_track_record_holds_each_snapshot_until_the_next(spark):
    # Invented prices: AAA doubles, then halves; CCC has no price before the second snapshot.
    d = [dt.date(2024, 1, day) for day in (2, 9, 16)]
    usable = px.usable_deliveries(prices_df(spark, [
        ("AAA", dt.date(2024, 1, 1), 10.0), ("AAA", d[1], 20.0), ("AAA", dt.date(2024, 1, 15), 10.0), ("CCC", d[1], 5.0)]))
    snaps = spark.createDataFrame(
        [(1, d[0], "AAA", 3.0), (1, d[0], "CCC", 7.0), (1, d[1], "AAA", 1.0), (1, d[1], "CCC", 4.0), (2, d[2], "AAA", 1.0)],
        "portfolio_id long, as_of date, ticker string, shares double")
    got = [tuple(r) for r in hold.track_record(snaps, usable, d[2]).orderBy("period_start").collect()]
    assert got == [(1, d[0], d[1], 1, 30.0, 60.0, 2.0, 2.0), (1, d[1], d[2], 0, 40.0, 30.0, 0.75, 1.5)]


def test_a_value_as_reported_ignores_later_deliveries(spark):
    day = dt.date(2024, 3, 28)
    first, later = (dt.datetime(2024, month, 28, 22, tzinfo=dt.timezone.utc) for month in (3, 4))
    bars = spark.createDataFrame(
        [("AAA", day, None, None, None, 10.0, None, first), ("AAA", day, None, None, None, 5.0, None, later),
         ("BBB", dt.date(2024, 3, 29), None, None, None, 1.0, None, later)], PRICE_BARS)
    snaps = spark.createDataFrame([(1, dt.date(2024, 3, 30), "AAA", 2.0)],
                                  "portfolio_id long, as_of date, ticker string, shares double")
    usable = px.usable_deliveries(bars)
    then, now = [hold.value_positions(hold.price_common_date(snaps, usable, as_delivered=known)) for known in (True, False)]
    row = hold.restatements(then, now).first()
    assert (row.value_then, row.value_now, row.ratio) == (20.0, 10.0, 0.5)


def test_security_master_takes_the_most_common_spelling(spark):
    rows = [(1, "AAA", " Alpha ", "tech"), (2, "AAA", "Alpha", " TECH"), (3, "AAA", "Beta", "Energy"),
            (1, "BBB", "b", None), (2, "BBB", "a", ""), (3, "CCC", None, None)]
    snaps = spark.createDataFrame(rows, "portfolio_id long, ticker string, name string, sector string")
    got = [tuple(r) for r in pos.security_master(snaps).orderBy("ticker").collect()]
    assert got == [("AAA", "Alpha", "TECH", 2, 2, 3), ("BBB", "a", None, 2, 0, 2), ("CCC", None, None, 0, 0, 1)]


@pytest.mark.parametrize("df,crit,p", [(10, 2.228139, 0.073388), (60, 2.000298, 0.050033)])
def test_t_distribution_against_its_table(spark, df, crit, p):
    row = spark.range(1).select(stats.t_975(F.lit(df)).alias("crit"), stats.t_two_sided_p(F.lit(2.0), F.lit(df)).alias("p")).first()
    assert math.isclose(row.crit, crit, abs_tol=1e-6) and math.isclose(row.p, p, abs_tol=1e-6)


@pytest.mark.parametrize("changes, returns, months, correlation, beta", [
    ([1.0, 2.0, 3.0], [0.1, 0.2, 0.3], 3, 1.0, 0.1),
    ([1.0, 1.0, 1.0], [0.1, 0.2, 0.4], 3, None, None),
    ([1.0, 2.0, 4.0], [0.1, 0.1, 0.1], 3, None, None),
    ([1.0, 1.0], [0.1, 0.2], 2, None, None),
])
def test_sensitivity_to_a_constant_series_is_null(spark, changes, returns, months, correlation, beta):
    month = [dt.date(2024, m, 1) for m in (1, 2, 3)]
    port = spark.createDataFrame([(1, m, r) for m, r in zip(month, returns)], "portfolio_id long, month date, portfolio_return double")
    series = spark.createDataFrame([("S", m, c) for m, c in zip(month, changes)], "series_id string, month date, change double")
    row = ret.sensitivity(port, series).first()
    assert (row.months, row.correlation, row.beta) == (months, correlation and pytest.approx(correlation), beta and pytest.approx(beta))


def test_quality_profile_deals_a_long_feed_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(px, "DELIVERIES_PER_TASK", 10, raising=False)
    bar = lambda t, d, c, late=0: (t, dt.date(2024, 1, 1) + dt.timedelta(d), c, c, c, c, 1, dt.datetime(2024, 1, 1, 20, tzinfo=dt.timezone.utc) + dt.timedelta(d + late))
    feed = [bar("AAA", d, 5.0) for d in range(300)] * 2 + [bar(" aaa", 0, 6.0, late=3), bar("AAA", 1, None), bar("AAA", 2, 0.0), bar("BBB", 0, math.nan)]
    profile = px.quality_profile(spark.createDataFrame(feed, PRICE_BARS))
    assert {tuple(r) for r in profile.collect()} == {
        ("AAA", 603, 1, 0, 1, 300, 1, 1, 2, dt.date(2024, 1, 1), dt.date(2024, 10, 26)), ("BBB", 1, 0, 1, 0, 0, 0, 0, 1, None, None)}
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert ", 61), REPARTITION_BY_NUM" in plan
