"""Monthly returns of held tickers and of portfolios held at fixed weights.

A *book* is what one set of weights belongs to: a portfolio for the current
holdings, or a (portfolio, as_of) pair for the snapshot history.  Every
operator takes the book's key columns, so one plan serves both.

Returns follow the month numbering of each book: a book's months are the
months in which any of its tickers has a month-end bar, numbered in order,
and a ticker's return in month ``s`` needs its bar in month ``s - 1`` of
that numbering.  One missing bar therefore removes two returns, while a
month in which no held ticker trades is bridged.  A book's months are at
most the lookback (61 months), so the windows here are bounded per book.
Using today's weights for the whole history assumes monthly rebalancing and
carries look-ahead bias; that is the model's definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubfolio.operators.skew import fan_out_join

# Months of a five-year lookback; it only sizes tasks.
MONTHS = 60
# About how many macro series a month has; it only sizes tasks.
SERIES = 1000


def book_bars(held: DataFrame, bars: DataFrame, keys) -> DataFrame:
    """Month-end bars of each book's tickers: (keys..., ticker, month, close).

    A ticker held by many books is spread over several tasks.
    """
    return fan_out_join(held.select(*keys, "ticker").distinct(), bars.select("ticker", "month", "close"), "ticker",
                        matches=MONTHS)


def ticker_returns(bars: DataFrame, keys) -> DataFrame:
    """(keys..., ticker, month, ret) against the book's previous numbered month."""
    keys = list(keys)
    months = bars.select(*keys, "month").distinct()
    months = months.withColumn(
        "seq", F.row_number().over(Window.partitionBy(*keys).orderBy("month"))
    )
    numbered = bars.join(months, keys + ["month"])
    w = Window.partitionBy(*keys, "ticker").orderBy("month")
    ret = F.when(
        F.lag("seq").over(w) == F.col("seq") - F.lit(1),
        F.try_divide(F.col("close"), F.lag("close").over(w)) - F.lit(1.0),
    )
    return numbered.select(*keys, "ticker", "month", ret.alias("ret")).filter(F.col("ret").isNotNull())


def book_weights(holdings: DataFrame, keys) -> DataFrame:
    """(keys..., ticker, weight): a ticker's weights summed, null when none is known."""
    return holdings.groupBy(*keys, "ticker").agg(F.sum("weight").alias("weight"))


def weight_check(weights: DataFrame, keys, tol: float = 1e-6) -> DataFrame:
    """(keys..., weight_sum, weights_ok): do the non-null weights sum to 1 within ``tol``?"""
    s = weights.groupBy(*keys).agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight_sum"))
    return s.withColumn("weights_ok", F.abs(F.col("weight_sum") - F.lit(1.0)) < F.lit(tol))


def portfolio_returns(weights: DataFrame, rets: DataFrame, keys, tol: float = 1e-6) -> DataFrame:
    """(keys..., month, portfolio_return) for complete months of books whose weights sum to 1.

    A month is complete when every ticker of the book, null-weight ones
    included, has a return in it.
    """
    keys = list(keys)
    ok = weight_check(weights, keys, tol).filter("weights_ok")
    n = weights.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_tickers"))
    books = ok.join(n, keys).select(*keys, "n_tickers")
    per_month = rets.join(weights, keys + ["ticker"]).groupBy(*keys, "month").agg(
        F.count("ret").alias("n_ret"),
        F.sum(F.col("weight") * F.col("ret")).alias("portfolio_return"),
    )
    return per_month.join(books, keys).filter(F.col("n_ret") == F.col("n_tickers")).select(
        *keys, "month", "portfolio_return"
    )


def _months_held(closes) -> Column:
    """Bit i is set when the i-th close of an array is known; an array has at most 63."""
    at = F.sequence(F.lit(0), F.size(closes) - 1)
    return F.aggregate(at, F.lit(0).cast("long"), lambda bits, i: bits.bitwiseOR(
        F.when(F.get(closes, i).isNotNull(), F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))))


def returns_from_closes(held: DataFrame, keys, tol: float = 1e-6) -> DataFrame:
    """``portfolio_returns`` of books whose positions carry their month-end closes: (keys..., month, portfolio_return).

    ``held`` has keys, ticker, weight, first_month and closes, an array with one
    entry for each month from first_month on, null where there is no bar.  The
    months in which any or all of a book's tickers have a bar are two bit sets,
    so a position stays one row until the complete months are known, and only
    these are added up.
    """
    keys = list(keys)
    bits = held.withColumn("bits", _months_held(F.col("closes")))
    books = bits.groupBy(*keys).agg(
        F.bit_or("bits").alias("any"), F.bit_and("bits").alias("all"), F.max(F.size("closes")).alias("n"),
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("total")).filter(F.abs(F.col("total") - 1) < tol)
    before = lambda i: F.length(F.bin(F.col("any").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), i) - 1))) - 1
    steps = F.filter(F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda i: F.struct(i.alias("now"), before(i).cast("int").alias("before"))),
                     lambda s: (s["now"] > 0) & (F.getbit("all", s["now"]) == 1) & (F.getbit("all", s["before"]) == 1))
    ret = F.try_divide(F.get("closes", F.col("step.now")), F.get("closes", F.col("step.before"))) - F.lit(1.0)
    return (held.join(books.select(*keys, steps.alias("steps")), keys).withColumn("step", F.explode("steps"))
            .groupBy(*keys, F.add_months("first_month", F.col("step.now")).alias("month"))
            .agg(F.sum(F.col("weight") * ret).alias("portfolio_return")))


def regression_input(port_rets: DataFrame, factors: DataFrame, keys) -> DataFrame:
    """Portfolio returns matched to factor months exactly; excess over the risk-free rate.

    The factor table has one row per month since the file's start, a bounded
    dimension, so it is broadcast.
    """
    f = factors.select("month", "mkt_rf", "smb", "hml", "rf")
    return port_rets.join(F.broadcast(f), "month").select(
        *keys, "month", (F.col("portfolio_return") - F.col("rf")).alias("excess_return"),
        "mkt_rf", "smb", "hml",
    )


def calendar_returns(bars: DataFrame) -> DataFrame:
    """(ticker, month, ret): bar over the previous calendar month's bar, when both exist."""
    prev = bars.select(
        "ticker",
        F.add_months("month", 1).alias("month"),
        F.col("close").alias("prev_close"),
    )
    return bars.join(prev, ["ticker", "month"]).select(
        "ticker", "month", (F.col("close") / F.col("prev_close") - F.lit(1.0)).alias("ret")
    )


def return_summary(port_rets: DataFrame) -> DataFrame:
    """Mean, volatility, cumulative and annualised return and maximum drawdown per portfolio."""
    w = Window.partitionBy("portfolio_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    wealth = port_rets.withColumn("wealth", F.product(F.lit(1.0) + F.col("portfolio_return")).over(w))
    wealth = wealth.withColumn("peak", F.greatest(F.lit(1.0), F.max("wealth").over(w)))
    out = wealth.groupBy("portfolio_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("portfolio_return").alias("mean_return"),
        F.stddev_samp("portfolio_return").alias("volatility"),
        (F.product(F.lit(1.0) + F.col("portfolio_return")) - F.lit(1.0)).alias("cumulative_return"),
        F.max(F.lit(1.0) - F.col("wealth") / F.col("peak")).alias("max_drawdown"),
    )
    return out.select(
        "portfolio_id", "months", "mean_return",
        F.when(F.col("months") >= 2, F.col("volatility")).alias("volatility"),
        "cumulative_return",
        (F.pow(F.lit(1.0) + F.col("cumulative_return"), F.lit(12.0) / F.col("months")) - F.lit(1.0))
        .alias("annualised_return"),
        F.greatest(F.col("max_drawdown"), F.lit(0.0)).alias("max_drawdown"),
    )


def value_at_risk(port_rets: DataFrame, level: float = 0.05) -> DataFrame:
    """Historical value at risk and expected shortfall by nearest rank."""
    w = Window.partitionBy("portfolio_id").orderBy("portfolio_return")
    ranked = port_rets.select(
        "portfolio_id", "portfolio_return",
        F.row_number().over(w).alias("rn"),
        F.count(F.lit(1)).over(Window.partitionBy("portfolio_id")).alias("n"),
    )
    q = ranked.filter(F.col("rn") == F.ceil(F.lit(level) * F.col("n"))).select(
        "portfolio_id", "n", F.col("portfolio_return").alias("q")
    )
    tail = port_rets.join(q, "portfolio_id").filter(F.col("portfolio_return") <= F.col("q"))
    return tail.groupBy("portfolio_id").agg(
        F.first("n").alias("months"),
        (-F.first("q")).alias("var_95"),
        (-F.avg("portfolio_return")).alias("cvar_95"),
    )


def risk_adjusted(reg_input: DataFrame) -> DataFrame:
    """Sharpe ratio and excess-return statistics per portfolio."""
    out = reg_input.groupBy("portfolio_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("excess_return").alias("mean_excess"),
        F.stddev_samp("excess_return").alias("sd"),
        F.avg((F.col("excess_return") > 0).cast("double")).alias("hit_rate"),
    )
    sd = F.when(F.col("months") >= 2, F.col("sd"))
    return out.select(
        "portfolio_id", "months", "mean_excess", sd.alias("sd_excess"),
        (F.try_divide(F.col("mean_excess"), F.when(sd != 0, sd)) * F.sqrt(F.lit(12.0))).alias("sharpe"),
        "hit_rate",
    )


def tracking_summary(relative: DataFrame) -> DataFrame:
    """Active-return statistics per portfolio and benchmark.

    ``relative`` holds monthly portfolio and benchmark returns; months
    without a benchmark return do not count.  tracking_error is the sample
    standard deviation of the active return, annualised by sqrt(12);
    information_ratio is the annualised mean active return over it.
    """
    active = relative.filter(F.col("active_return").isNotNull())
    out = active.groupBy("portfolio_id", "benchmark").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("active_return").alias("mean_active"),
        F.stddev_samp("active_return").alias("sd"),
    )
    te = F.when(F.col("months") >= 2, F.col("sd") * F.sqrt(F.lit(12.0)))
    return out.select(
        "portfolio_id", "benchmark", "months", "mean_active", te.alias("tracking_error"),
        F.try_divide(F.col("mean_active") * F.lit(12.0), F.when(te != 0, te)).alias("information_ratio"),
    )


def pair_correlations(rets: DataFrame, kept_months: DataFrame) -> DataFrame:
    """Pearson correlation of monthly returns for each pair of a portfolio's tickers.

    The output is one row per pair by definition.  A kept month has a return
    of every ticker, so each ticker's returns become one array in month order,
    scaled to length 1, and a pair's correlation is the product of its arrays.
    """
    r = rets.join(kept_months.select("portfolio_id", "month"), ["portfolio_id", "month"], "left_semi")
    series = r.groupBy("portfolio_id", "ticker").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("month", "ret"))), lambda m: m["ret"]).alias("rets"),
        F.avg("ret").alias("mean"), F.var_pop("ret").alias("var"), F.count(F.lit(1)).alias("months"),
    )
    length = F.sqrt(F.col("var") * F.col("months"))
    scaled = F.when((F.col("months") >= 3) & (F.col("var") > 0),
                    F.transform("rets", lambda x: (x - F.col("mean")) / length))
    series = series.select("portfolio_id", "ticker", "months", scaled.alias("z"))
    a = series.select("portfolio_id", F.col("ticker").alias("ticker_a"), "months", F.col("z").alias("za"))
    b = series.select("portfolio_id", F.col("ticker").alias("ticker_b"), F.col("z").alias("zb"))
    # A portfolio with very many tickers has its pairs split over several tasks.
    pairs = fan_out_join(a, b, "portfolio_id", matches=F.count(F.lit(1))).filter(F.col("ticker_a") < F.col("ticker_b"))
    product = F.aggregate(F.zip_with("za", "zb", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    return pairs.select("portfolio_id", "ticker_a", "ticker_b", "months", product.alias("correlation"))


def contributions(weights: DataFrame, rets: DataFrame, port_rets: DataFrame) -> DataFrame:
    """What each holding adds to its portfolio's mean monthly return and to its risk.

    The return contribution is the weight times the holding's mean return; the
    risk contribution is the weight times its beta to the portfolio.  Over a
    portfolio they sum to its mean return and to 1.  A null weight gives null
    contributions; with one month or constant returns there is no risk to share.
    """
    stats = rets.join(port_rets, ["portfolio_id", "month"]).groupBy("portfolio_id", "ticker").agg(
        F.count(F.lit(1)).alias("months"), F.avg("ret").alias("mean"),
        F.covar_pop("ret", "portfolio_return").alias("cov"),
        F.when(F.min("portfolio_return") < F.max("portfolio_return"), F.var_pop("portfolio_return")).alias("var"),
    )
    return stats.join(weights, ["portfolio_id", "ticker"]).select(
        "portfolio_id", "ticker", "months", "weight",
        (F.col("weight") * F.col("mean")).alias("return_contribution"),
        (F.col("weight") * F.try_divide("cov", "var")).alias("risk_contribution"),
    )


def sensitivity(port_rets: DataFrame, changes: DataFrame) -> DataFrame:
    """Correlation and slope of portfolio returns on each series' change in the same month.

    ``changes`` holds series_id, month and change.  Both numbers are null below
    three months or when either side is constant.  A month's portfolios are
    spread over several tasks, as each meets every series.
    """
    both = fan_out_join(port_rets, changes, "month", matches=SERIES)
    x, y = F.col("change"), F.col("portfolio_return")
    out = both.groupBy("portfolio_id", "series_id").agg(
        F.count(F.lit(1)).alias("months"), F.covar_pop(y, x).alias("cov"),
        F.var_pop(x).alias("var"), F.var_pop(y).alias("var_y"), ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("varies"),
    )
    defined = (F.col("months") >= 3) & F.col("varies")
    # Not F.corr, which raises a division by zero for a pair with a constant side.
    r = F.try_divide("cov", F.sqrt("var") * F.sqrt("var_y"))
    return out.select("portfolio_id", "series_id", "months", F.when(defined, r).alias("correlation"),
                      F.when(defined, F.try_divide("cov", "var")).alias("beta"))
