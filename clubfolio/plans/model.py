"""Three-factor model jobs: factor file, monthly returns, regressions and risk summaries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubfolio.functions import add_months, as_date, lookback_start, lookback_start_col, month_index
from clubfolio.operators import factors as fac
from clubfolio.operators import prices as px
from clubfolio.operators import regression as reg
from clubfolio.operators import returns as ret
from clubfolio.operators import stability
from clubfolio.operators.macro import monthly_changes
from clubfolio.operators.momentum import momentum_factor as momentum_returns
from clubfolio.operators.optimisation import minimum_variance
from clubfolio.plans.common import DEFAULT_AS_OF, LOOKBACK_MONTHS, clean_universe, usable_prices
from clubfolio.sources import handoff, sinks, tables
from clubfolio.sources.factor_file import read_factor_file

PID = ["portfolio_id"]


class EmptyPriceHistoryError(RuntimeError):
    """The price history request for the held tickers returned nothing."""


# --- factor file -------------------------------------------------------------

def load_factors(lines: DataFrame) -> DataFrame:
    """Clean monthly factors from the file's text lines, validated.

    The factor table is a small dimension (one row per month of the file), so
    re-parsing it where it is used costs less than storing it.
    """
    order = fac.header_order(lines)
    factors = fac.clean_factors(lines, order)
    fac.validate_factors(factors)
    return factors


def factor_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean monthly market, size, value and risk-free returns as fractions."""
    return load_factors(tables.factor_lines(spark, data_dir))


def factor_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every factor-file line not kept as a monthly row, with the reason."""
    return fac.rejected_lines(tables.factor_lines(spark, data_dir))


def factor_head_tail(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first and last ``n`` months of the clean factor table."""
    return fac.head_tail(factor_file_load(spark, data_dir), n)


def momentum_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """A monthly momentum factor from the whole price feed, a fourth one beside those of the factor file."""
    return momentum_returns(usable_prices(spark, data_dir))


# --- monthly returns -----------------------------------------------------------

def _holdings(spark, data_dir, as_of):
    from clubfolio.plans.valuation import holdings_valuation

    return holdings_valuation(spark, data_dir, as_of)


def _book_bars(spark, data_dir, holdings, as_of, months):
    bars = px.monthly_bars(usable_prices(spark, data_dir), lookback_start(as_of, months), as_of)
    return ret.book_bars(holdings, bars, PID)


def _returns(spark, data_dir, as_of, months, holdings=None):
    """(holdings, ticker returns, portfolio returns), each computed once."""
    holdings = holdings if holdings is not None else _holdings(spark, data_dir, as_of)
    bars = sinks.materialize(_book_bars(spark, data_dir, holdings, as_of, months))
    if bars.isEmpty() and not holdings.isEmpty():
        raise EmptyPriceHistoryError(f"no month-end prices for the held tickers up to {as_of}")
    rets = ret.ticker_returns(bars, PID)
    weights = ret.book_weights(holdings, PID)
    return holdings, rets, ret.portfolio_returns(weights, rets, PID)


def ticker_monthly_returns(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                           months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Monthly returns of each held ticker over its portfolio's numbered months."""
    holdings = _holdings(spark, data_dir, as_of)
    return ret.ticker_returns(_book_bars(spark, data_dir, holdings, as_of, months), PID)


def portfolio_monthly_returns(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                              months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Monthly returns of each portfolio held at today's weights."""
    return _returns(spark, data_dir, as_of, months)[2]


def weight_violations(spark: SparkSession, data_dir: str, holdings_root: str | None = None,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Portfolios of the stored holdings table whose non-null weights do not sum to 1 within 1e-6.

    Weights are right when written; an edit of the file can break them.  Without
    ``holdings_root`` the holdings are valued and stored first.
    """
    from clubfolio.plans.valuation import holdings_table

    holdings = handoff.read_holdings(spark, holdings_root) if holdings_root else holdings_table(spark, data_dir, as_of=as_of)
    return ret.weight_check(ret.book_weights(holdings, PID), PID).filter(~F.col("weights_ok")).drop("weights_ok")


def _regression_rows(spark, data_dir, as_of, months=LOOKBACK_MONTHS):
    """(holdings, regression rows) with the holdings computed once."""
    holdings, _, port = _returns(spark, data_dir, as_of, months)
    factors = factor_file_load(spark, data_dir)
    return holdings, sinks.materialize(ret.regression_input(port, factors, PID))


def regression_input(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                     months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Portfolio excess returns aligned with the factors of the same month."""
    return _regression_rows(spark, data_dir, as_of, months)[1]


# --- factor model ----------------------------------------------------------------

def _fits(spark, data_dir, as_of):
    """(regression rows, fits) for every valued portfolio, including those without rows."""
    holdings, rows = _regression_rows(spark, data_dir, as_of)
    books = holdings.select("portfolio_id").distinct()
    moments = reg.moments(rows, PID)
    fits = reg.solve(books.join(moments, PID, "left").fillna({"n": 0}))
    return rows, fits


def factor_model_coefficients(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Alpha and loadings with classical inference for every portfolio."""
    _, fits = _fits(spark, data_dir, as_of)
    return reg.coefficient_table(fits, PID).select(
        "portfolio_id", "term", "coef", "std_err", "t_stat", "p_value", "ci_low", "ci_high", "status"
    )


def factor_model_p_values(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """P-values and intervals of the fitted terms beside the t distribution's critical value."""
    _, fits = _fits(spark, data_dir, as_of)
    return reg.coefficient_table(fits, PID).filter(F.col("status") == "ok").select(
        "portfolio_id", "term", F.col("df_resid").alias("df"), "coef", "std_err", "t_stat", "p_value", "t_crit",
        "ci_low", "ci_high")


def factor_model_fit_statistics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Goodness of fit of every portfolio's model."""
    _, fits = _fits(spark, data_dir, as_of)
    return reg.fit_statistics(fits, PID)


def factor_model_residual_diagnostics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Durbin-Watson, normality tests and condition number of every fit."""
    rows, fits = _fits(spark, data_dir, as_of)
    fits = sinks.materialize(fits)
    diag = reg.residual_diagnostics(rows, fits, PID)
    return fits.select("portfolio_id", "status").join(diag, PID, "left").select(
        "portfolio_id", "durbin_watson", "skew", "kurtosis", "jarque_bera", "jb_p_value",
        "omnibus", "omnibus_p_value", "cond_no", "status",
    )


def factor_fitted_returns(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly fitted excess returns and residuals of the 'ok' fits."""
    rows, fits = _fits(spark, data_dir, as_of)
    return reg.fitted_values(rows, fits, PID).select(
        "portfolio_id", "month", "excess_return", "fitted", "residual"
    )


def rolling_factor_loadings(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                            window_months: int = 36, min_obs: int = 24) -> DataFrame:
    """Loadings over trailing calendar-month windows of each portfolio's regression rows.

    The frame is a range over the month number, so a gap in the months
    shrinks the window instead of stretching it.  A portfolio has at most the
    lookback's months, so its window partition is bounded.
    """
    rows = regression_input(spark, data_dir, as_of).withColumn("mi", month_index("month"))
    m = reg.rolling_moments(rows, PID, F.col("mi"), -(window_months - 1))
    fits = reg.solve(m.filter(F.col("n") >= min_obs))
    ok = F.col("status") == "ok"
    return fits.select(
        "portfolio_id", "month", F.col("n").cast("long").alias("n_obs"),
        F.col("b0").alias("alpha"), F.col("b1").alias("b_mkt"), F.col("b2").alias("b_smb"),
        F.col("b3").alias("b_hml"), F.when(ok, F.try_divide(F.col("ess"), F.col("sst"))).alias("r2"),
    )


def ticker_factor_loadings(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                           months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Loadings of every ticker in the feed on the three factors over the lookback."""
    bars = px.monthly_bars(usable_prices(spark, data_dir), lookback_start(as_of, months), as_of)
    factors = factor_file_load(spark, data_dir)
    rows = ret.calendar_returns(bars).join(F.broadcast(factors), "month").select(
        "ticker", "month", (F.col("ret") - F.col("rf")).alias("excess_return"), "mkt_rf", "smb", "hml"
    )
    fits = reg.group_fit(rows, ["ticker"])
    ok = F.col("status") == "ok"
    return fits.select(
        "ticker", F.col("n").cast("long").alias("n_obs"),
        F.col("b0").alias("alpha"), F.col("b1").alias("b_mkt"), F.col("b2").alias("b_smb"),
        F.col("b3").alias("b_hml"), F.when(ok, F.try_divide(F.col("ess"), F.col("sst"))).alias("r2"),
        "status",
    )


def factor_model_history(spark: SparkSession, data_dir: str, months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Refit every portfolio's model at each snapshot date with that day's weights.

    Each (portfolio, as_of) is a book.  A ticker's month-end closes are one
    array, which each position is joined to once; its last entry is the last
    clean close on or before as_of.
    """
    from clubfolio.plans.valuation import holdings_history

    keys = ["portfolio_id", "as_of"]
    hist = holdings_history(spark, data_dir)
    weights = sinks.materialize(ret.book_weights(hist, keys))
    usable = usable_prices(spark, data_dir)
    series = px.monthly_close_series(usable)
    closes = px.clean_closes(usable).withColumn("month", F.trunc("date", "month"))
    partial = (
        closes.join(weights.select("ticker", "as_of").distinct().withColumn("month", F.trunc("as_of", "month")), ["ticker", "month"])
        .filter(F.col("date") <= F.col("as_of"))
        .groupBy("ticker", "as_of")
        .agg(F.max(F.struct("date", "close"))["close"].alias("last_close"))
    )
    start = lookback_start_col("as_of", months)
    whole = F.transform(F.sequence(month_index(start), month_index("as_of") - 1), lambda m: F.get("closes", m - F.col("first_index")))
    held = weights.join(series, "ticker").join(partial, ["ticker", "as_of"], "left").select(
        *keys, "ticker", "weight", start.alias("first_month"), F.concat(whole, F.array("last_close")).alias("closes"))
    port = ret.returns_from_closes(sinks.materialize(held), keys)
    rows = ret.regression_input(port, factor_file_load(spark, data_dir), keys)
    books = hist.select(*keys).distinct()
    fits = reg.solve(books.join(reg.moments(rows, keys), keys, "left").fillna({"n": 0}))
    return reg.coefficient_table(fits, keys, with_inference=False).select(
        *keys, "term", F.col("n").cast("long").alias("n_obs"), "coef", "std_err", "t_stat", "status"
    )


def loading_breaks(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, penalty: float | None = None) -> DataFrame:
    """Months at which a portfolio's alpha or factor loadings changed, with the loadings of each stretch between them."""
    return stability.loading_breaks(regression_input(spark, data_dir, as_of), penalty=penalty)


def alpha_bootstrap_intervals(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Confidence intervals for each portfolio's alpha that assume neither normal nor independent residuals."""
    return stability.alpha_intervals(*_fits(spark, data_dir, as_of))


# --- risk summaries ----------------------------------------------------------------

def historical_value_at_risk(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One-month 95% historical value at risk and expected shortfall."""
    return ret.value_at_risk(portfolio_monthly_returns(spark, data_dir, as_of))


def risk_adjusted_returns(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sharpe ratio and excess-return statistics."""
    return ret.risk_adjusted(regression_input(spark, data_dir, as_of))


def portfolio_return_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean, volatility, cumulative and annualised return and maximum drawdown."""
    return ret.return_summary(portfolio_monthly_returns(spark, data_dir, as_of))


def benchmark_relative_returns(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each portfolio's monthly return against each of its benchmarks."""
    bench = clean_universe(spark, data_dir).filter(F.col("role") == "BENCHMARK").select(
        "portfolio_id", F.col("ticker").alias("benchmark")
    ).distinct()
    names = bench.select(F.col("benchmark").alias("ticker")).distinct()
    bars = px.monthly_bars(usable_prices(spark, data_dir), None, as_of).join(names, "ticker", "left_semi")
    bret = ret.calendar_returns(bars).select(
        F.col("ticker").alias("benchmark"), "month", F.col("ret").alias("benchmark_return")
    )
    port = portfolio_monthly_returns(spark, data_dir, as_of)
    return port.join(bench, "portfolio_id").join(bret, ["benchmark", "month"], "left").select(
        "portfolio_id", "benchmark", "month", "portfolio_return", "benchmark_return",
        (F.col("portfolio_return") - F.col("benchmark_return")).alias("active_return"),
    )


def benchmark_tracking_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tracking error and information ratio of each portfolio against each of its benchmarks."""
    return ret.tracking_summary(benchmark_relative_returns(spark, data_dir, as_of))


def holding_return_correlations(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pairwise correlation of the held tickers' monthly returns over kept months."""
    _, rets, port = _returns(spark, data_dir, as_of, LOOKBACK_MONTHS)
    return ret.pair_correlations(sinks.materialize(rets), port)


def holding_contributions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What each holding adds to its portfolio's average monthly return and to its risk."""
    holdings, rets, port = _returns(spark, data_dir, as_of, LOOKBACK_MONTHS)
    return ret.contributions(ret.book_weights(holdings, PID), sinks.materialize(rets), port)


def minimum_variance_weights(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Long-only weights with the least variance of monthly returns, beside the variance at today's weights."""
    _, rets, port = _returns(spark, data_dir, as_of, LOOKBACK_MONTHS)
    return minimum_variance(rets, sinks.materialize(port))


def macro_sensitivity(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How each portfolio's monthly returns move with the monthly change of each macro series."""
    from clubfolio.plans.macro import macro_monthly_panel

    changes = monthly_changes(macro_monthly_panel(spark, data_dir))
    return ret.sensitivity(sinks.materialize(portfolio_monthly_returns(spark, data_dir, as_of)), changes)


def watchlist_performance(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Trailing one-, three- and twelve-month returns of every watchlist ticker.

    All four reference closes come from one aggregate per ticker: a
    conditional maximum of (date, fetched_at, close) for each cut-off date.
    """
    watch = clean_universe(spark, data_dir).filter(F.col("role") == "WATCHLIST").select(
        "portfolio_id", "ticker"
    )
    names = watch.select("ticker").distinct()
    d = as_date(as_of)
    cutoffs = {"last": d, "m1": add_months(d, -1), "m3": add_months(d, -3), "m12": add_months(d, -12)}
    usable = usable_prices(spark, data_dir).filter(F.col("date") <= F.lit(d))
    aggs = [
        F.max(F.when(F.col("date") <= F.lit(c), F.struct("date", "fetched_at", "close"))).alias(k)
        for k, c in cutoffs.items()
    ]
    closes = usable.groupBy("ticker").agg(*aggs).join(names, "ticker", "left_semi")
    out = watch.join(closes, "ticker", "left")

    def r(k):
        return F.col("last.close") / F.col(f"{k}.close") - F.lit(1.0)

    return out.select(
        "portfolio_id", "ticker", F.col("last.date").alias("last_date"),
        F.col("last.close").alias("last_close"),
        r("m1").alias("ret_1m"), r("m3").alias("ret_3m"), r("m12").alias("ret_12m"),
    )


def _fits_from_files(spark, data_dir, holdings_root, factor_file, as_of, months=LOOKBACK_MONTHS):
    """(weights, regression rows, fits) from the stored holdings and, when given, the factor text file."""
    holdings = sinks.materialize(handoff.read_holdings(spark, holdings_root))
    factors = load_factors(read_factor_file(spark, factor_file)) if factor_file else factor_file_load(spark, data_dir)
    _, _, port = _returns(spark, data_dir, as_of, months, holdings)
    rows = sinks.materialize(ret.regression_input(port, factors, PID))
    books = holdings.select("portfolio_id").distinct()
    fits = sinks.materialize(reg.solve(books.join(reg.moments(rows, PID), PID, "left").fillna({"n": 0})))
    return ret.book_weights(holdings, PID), rows, fits


def factor_model_summary(spark: SparkSession, data_dir: str, holdings_root: str, factor_file: str,
                         as_of=DEFAULT_AS_OF) -> DataFrame:
    """One line per portfolio of the stored holdings: its fitted months, loadings and R².

    A portfolio whose weights do not sum to 1, for example after an edit of the
    file, is not fitted and has the status 'bad_weights'.
    """
    weights, rows, fits = _fits_from_files(spark, data_dir, holdings_root, factor_file, as_of)
    span = rows.groupBy("portfolio_id").agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"))
    r2 = F.when(F.col("status") == "ok", F.try_divide("ess", "sst"))
    status = F.when(F.col("weights_ok"), F.col("status")).otherwise("bad_weights")
    return fits.join(ret.weight_check(weights, PID), PID).join(span, PID, "left").select(
        "portfolio_id", F.col("n").cast("long").alias("n_obs"), "first_month", "last_month",
        *[F.col(f"b{i}").alias(term) for i, term in enumerate(reg.TERMS)], r2.alias("r2"), status.alias("status"))


def factor_model_table(spark: SparkSession, data_dir: str, work_dir: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Value and store the holdings, fit and store the model from them, and return the coefficient table."""
    from clubfolio.plans.valuation import holdings_table

    work_dir = work_dir or tables.new_work_dir(spark, "factor_model")
    holdings_table(spark, data_dir, work_dir, as_of)
    written = run_factor_model(spark, data_dir, os.path.join(work_dir, "holdings_latest"), os.path.join(work_dir, "model"), as_of)
    return sinks.read_published(spark, written["coefficients"])


@sinks.temporary_tables()
def run_factor_model(spark: SparkSession, data_dir: str, holdings_root: str, out_root: str,
                     as_of=DEFAULT_AS_OF, months: int = LOOKBACK_MONTHS, factor_file: str | None = None) -> dict[str, str]:
    """The model job over the holdings the valuation job handed on.

    Reads weights from the holdings CSV table, reports portfolios whose
    weights do not sum to 1 (they are not fitted), fails when no price
    history exists for the held tickers or the factor file is missing, and
    stores coefficients, fit statistics and residual diagnostics as tables.
    Factors come from ``factor_file`` when it is given, else from the table.
    Returns the folder of each table written.
    """
    weights, rows, fits = _fits_from_files(spark, data_dir, holdings_root, factor_file, as_of, months)
    tables_out = {
        "weight_violations": ret.weight_check(weights, PID).filter(~F.col("weights_ok")).drop("weights_ok"),
        "coefficients": reg.coefficient_table(fits, PID).select(
            "portfolio_id", "term", "coef", "std_err", "t_stat", "p_value", "ci_low", "ci_high", "status"),
        "fit_statistics": reg.fit_statistics(fits, PID),
        "residual_diagnostics": fits.select("portfolio_id", "status").join(
            reg.residual_diagnostics(rows, fits, PID), PID, "left"),
    }
    written = {}
    for name, df in tables_out.items():
        written[name] = os.path.join(out_root, name)
        sinks.publish(df, written[name])
    return written
