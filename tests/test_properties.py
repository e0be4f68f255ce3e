"""Properties: order and partitioning change nothing, cleaning is idempotent, weights are scale-free."""

import math
import os
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clubfolio.functions import clean_ticker, parse_shares
from clubfolio.plans import model, positions, prices, valuation
from clubfolio.sources import tables

SPACES = [" ", "\t", " ", " ", "　", "\n", " "]


@pytest.fixture(scope="module")
def shuffled_copy(spark, data_dir_for):
    """The odd tables rewritten in random row order and a different partition count."""
    src = data_dir_for("odd")
    out = tempfile.mkdtemp(prefix="clubfolio-shuffled-")
    for name in tables.SCHEMAS:
        df = tables.read_table(spark, src, name)
        (df.withColumn("_r", F.rand(11)).orderBy("_r").drop("_r").repartition(5)
         .write.parquet(os.path.join(out, f"{name}.parquet")))
    return out


def row_key(row):
    return tuple((v is None, str(v) if not isinstance(v, float) else round(v, 9)) for v in row)


JOBS = [
    positions.latest_positions, positions.position_changes, prices.clean_daily_prices,
    prices.price_quality_report, valuation.holdings_valuation, valuation.holdings_history,
    model.portfolio_monthly_returns, model.ticker_factor_loadings,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_row_order_and_partitions_change_nothing(spark, data_dir_for, shuffled_copy, job):
    a = job(spark, data_dir_for("odd")).collect()
    b = job(spark, shuffled_copy).collect()
    a, b = sorted(a, key=row_key), sorted(b, key=row_key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-12)
            else:
                assert u == v


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(SPACES + [""]), st.text("abcXYZ.", min_size=0, max_size=5),
                          st.sampled_from(SPACES + [""])), min_size=1, max_size=8))
def test_ticker_cleaning_is_idempotent_and_strips_all_spaces(spark, cells):
    raw = [a + t + b for a, t, b in cells]
    df = spark.createDataFrame([(r,) for r in raw], "t string")
    once = df.select(clean_ticker("t").alias("c"))
    twice = once.select(clean_ticker("c").alias("c"))
    got = [r.c for r in once.collect()]
    assert got == [r.c for r in twice.collect()]
    assert got == [r.strip().upper() for r in raw]


@pytest.mark.parametrize("text,value", [
    ("1,200", 1200.0), (" 50.5 ", 50.5), ("0.5e3", 500.0), ("-3", -3.0), ("+4", 4.0), (".5", 0.5),
    ("", None), (None, None), ("1d", None), ("NaN", None), ("inf", None), ("$5", None), ("12 sh", None),
    (" 1,000\t", 1000.0),
])
def test_share_parsing(spark, text, value):
    got = spark.createDataFrame([(text,)], "s string").select(parse_shares("s").alias("v")).collect()[0].v
    assert got == value


def test_scaling_shares_changes_no_weight(spark, data_dir_for):
    from clubfolio.operators import holdings as hold
    from clubfolio.plans.common import current_positions, usable_prices

    d = data_dir_for("sf0.01")
    pos = current_positions(spark, d).select("portfolio_id", "as_of", "ticker", "shares")
    usable = usable_prices(spark, d)
    base = {(r.portfolio_id, r.ticker): r.weight for r in
            hold.value_positions(hold.price_per_ticker(pos, usable, "2025-12-31")).collect()}
    scaled = pos.withColumn("shares", F.col("shares") * 7.0)
    again = {(r.portfolio_id, r.ticker): r.weight for r in
             hold.value_positions(hold.price_per_ticker(scaled, usable, "2025-12-31")).collect()}
    assert base.keys() == again.keys() and base
    for k in base:
        if base[k] is None:
            assert again[k] is None
        else:
            assert math.isclose(base[k], again[k], rel_tol=1e-12)


def test_residuals_are_orthogonal_to_the_factors(spark, data_dir_for):
    d = data_dir_for("sf0.01")
    fitted = model.factor_fitted_returns(spark, d)
    rows = model.regression_input(spark, d)
    sums = fitted.join(rows, ["portfolio_id", "month"]).groupBy("portfolio_id").agg(
        F.sum("residual").alias("e"), F.sum(F.col("residual") * F.col("mkt_rf")).alias("e1"),
        F.sum(F.col("residual") * F.col("smb")).alias("e2"), F.sum(F.col("residual") * F.col("hml")).alias("e3"),
    ).collect()
    assert sums
    for r in sums:
        assert max(abs(r.e), abs(r.e1), abs(r.e2), abs(r.e3)) < 1e-12


def test_fan_out_join_equals_plain_join_and_spreads_hot_keys(spark):
    from clubfolio.operators.skew import fan_out_join

    # Invented rows: one hot key holds 80% of the many side.
    many = spark.range(0, 4000).select(
        F.when(F.col("id") % 10 < 8, F.lit("HOT")).otherwise(F.concat(F.lit("T"), (F.col("id") % 7).cast("string")))
        .alias("ticker"), F.col("id").alias("pid"))
    few = spark.range(0, 12).crossJoin(
        spark.createDataFrame([("HOT",)] + [(f"T{i}",) for i in range(7)], "ticker string")
    ).select("ticker", F.col("id").alias("day"))
    salted = fan_out_join(many, few, "ticker", matches=12, rows_per_task=5000)
    plain = many.join(few, "ticker").select(*salted.columns)
    assert salted.count() == plain.count() == 4000 * 12
    assert salted.exceptAll(plain).count() == 0
    salts = salted.filter("ticker = 'HOT'").count()
    assert salts == 3200 * 12
