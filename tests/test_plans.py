"""Physical plans: equi-joins only, no row-at-a-time Python, filters reach the scans."""

import pytest

from clubfolio.plans import model, positions, prices, universe, valuation


def plan_text(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


JOBS = [
    positions.position_violations,
    positions.latest_positions,
    positions.position_changes,
    prices.clean_daily_prices,
    prices.price_coverage,
    prices.price_quality_report,
    prices.recent_prices,
    universe.universe_unpriced_tickers,
    valuation.holdings_valuation,
    valuation.valuation_violations,
    valuation.holdings_history,
    valuation.portfolio_daily_values,
    model.portfolio_monthly_returns,
    model.factor_model_coefficients,
    model.rolling_factor_loadings,
    model.ticker_factor_loadings,
    model.factor_model_history,
    model.watchlist_performance,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_single_task_or_row_udf(spark, data_dir_for, job):
    text = plan_text(job(spark, data_dir_for("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "SinglePartition"):
        assert bad not in text, f"{job.__name__} plans {bad}"


def test_python_udfs_only_on_model_tables(spark, data_dir_for):
    d = data_dir_for("sf0.001")
    for job in (prices.clean_daily_prices, valuation.holdings_valuation, model.portfolio_monthly_returns):
        assert "ArrowEvalPython" not in plan_text(job(spark, d))


def test_date_filters_reach_the_price_scan(spark, data_dir_for):
    text = plan_text(prices.clean_daily_prices(spark, data_dir_for("sf0.001")))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters") and "close" in line]
    assert pushed and "IsNotNull(close)" in pushed[0] and "GreaterThanOrEqual(date" in pushed[0]


def test_only_needed_columns_are_read(spark, data_dir_for):
    text = plan_text(prices.last_close_per_ticker(spark, data_dir_for("sf0.001")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas == ["ReadSchema: struct<ticker:string,date:date,close:double,fetched_at:timestamp>"]
