"""The chained nightly run hands tables from job to job."""

import os
import tempfile

from clubfolio.plans import publish
from clubfolio.sources import handoff, sinks
from tests.compare import assert_same_rows


def test_nightly_run_chains_the_jobs(spark, data_dir_for):
    out = tempfile.mkdtemp(prefix="clubfolio-nightly-")
    summary = {(r.step, r.table): r for r in publish.nightly_portfolio_run(spark, data_dir_for("sf0.01"), out).collect()}
    assert summary[("sync", "snapshots")].rows > 0
    assert summary[("prices", "prices")].rows > 0
    holdings = handoff.read_holdings(spark, summary[("valuation", "holdings")].path)
    assert holdings.count() == summary[("valuation", "holdings")].rows
    coef = sinks.read_published(spark, summary[("model", "coefficients")].path)
    books = holdings.select("portfolio_id").distinct().count()
    assert coef.count() == 4 * books
    assert summary[("exports", "portfolio_summary")].rows == books
    # Every later table says the same as the stored holdings.
    want = holdings.select("portfolio_id", "ticker", "value", "weight").toPandas()
    published = sinks.read_published(spark, os.path.join(out, "cleaned", "holdings"))
    exported = sinks.read_published(spark, summary[("exports", "positions_current")].path, "csv",
                                    "portfolio_id long, as_of date, ticker string, name string, sector string, shares double, price double, value double, weight double")
    for table in (published, exported):
        assert_same_rows(table.select("portfolio_id", "ticker", "value", "weight"), want)


def test_handoff_chain_matches_direct_results(spark, data_dir_for):
    import os

    from clubfolio.plans import model, positions, valuation
    from clubfolio.sources import tables
    from tests.compare import assert_same_rows

    d = data_dir_for("sf0.01")
    out = tempfile.mkdtemp(prefix="clubfolio-chain-")
    positions.run_position_sync(tables.position_sheets(spark, d), os.path.join(out, "snap"),
                                os.path.join(out, "latest"), as_of="2025-12-31")
    held = valuation.run_valuation(spark, d, os.path.join(out, "latest"), os.path.join(out, "holdings"),
                                   os.path.join(out, "violations"), "2025-12-31")
    assert_same_rows(held, valuation.holdings_valuation(spark, d).toPandas())
    written = model.run_factor_model(spark, d, os.path.join(out, "holdings"), os.path.join(out, "model"))
    coef = sinks.read_published(spark, written["coefficients"])
    assert_same_rows(coef, model.factor_model_coefficients(spark, d).toPandas(), rel=1e-9, abs_tol=1e-12)
    violations = sinks.read_published(spark, os.path.join(out, "violations"))
    assert_same_rows(violations, valuation.valuation_violations(spark, d).toPandas())


def test_per_ticker_valuation_job(spark, data_dir_for):
    import os

    from clubfolio.plans import positions, valuation
    from clubfolio.sources import tables
    from tests.compare import assert_same_rows

    d = data_dir_for("sf0.01")
    out = tempfile.mkdtemp(prefix="clubfolio-pt-")
    positions.run_position_sync(tables.position_sheets(spark, d), os.path.join(out, "snap"),
                                os.path.join(out, "latest"), as_of="2025-12-31")
    held = valuation.run_valuation(spark, d, os.path.join(out, "latest"), os.path.join(out, "holdings"),
                                   os.path.join(out, "violations"), "2025-12-31", mode="per_ticker")
    direct = valuation.holdings_valuation_per_ticker(spark, d).drop("price_date")
    assert_same_rows(held, direct.toPandas())
    rules = {r.rule for r in sinks.read_published(spark, os.path.join(out, "violations")).collect()}
    assert "no_prices" not in rules


def test_an_edited_weight_is_reported(spark, data_dir_for):
    import os

    from pyspark.sql import functions as F

    from clubfolio.plans import model, valuation

    d, out = data_dir_for("sf0.01"), tempfile.mkdtemp(prefix="clubfolio-weights-")
    held = valuation.holdings_table(spark, d, out)
    assert held.count() > 0 and model.weight_violations(spark, d, os.path.join(out, "holdings_latest")).isEmpty()
    edited = os.path.join(out, "edited")
    handoff.write_holdings(held.withColumn("weight", F.col("weight") * 1.1), edited)
    assert model.weight_violations(spark, d, edited).count() == held.select("portfolio_id").distinct().count()


def test_jobs_leave_two_versions_and_no_intermediate_tables(spark, data_dir_for):
    import glob
    import os

    from clubfolio.plans import valuation
    from clubfolio.sources.tables import shared_dir

    def intermediate():
        return set(glob.glob(os.path.join(shared_dir(spark), "clubfolio", "tables", "*")))

    before, out = intermediate(), tempfile.mkdtemp(prefix="clubfolio-versions-")
    for _ in range(3):
        rows = valuation.portfolio_summary_export(spark, data_dir_for("sf0.01"), export_dir=out)
    assert rows.count() > 0
    assert len(glob.glob(os.path.join(out, "version=*"))) == 2 and intermediate() == before


def test_merging_a_fetch_day_again_changes_nothing(spark, data_dir_for):
    import os

    from clubfolio.plans import prices
    from clubfolio.sources import tables

    d, out = data_dir_for("sf0.001"), tempfile.mkdtemp(prefix="clubfolio-replay-")
    before = sorted(map(tuple, prices.price_upsert(spark, d, out).select("ticker", "date", "close", "fetched_at").collect()))
    table = os.path.join(out, "prices")
    prices.merge_deliveries(tables.price_bars(spark, d), table, "2023-01-02", "2023-03-31")
    after = sorted(map(tuple, sinks.read_price_table(spark, table).select("ticker", "date", "close", "fetched_at").collect()))
    assert after == before
