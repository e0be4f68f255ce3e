"""Weights with the least variance, solved for each portfolio."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x without negative entries that brings a @ x closest to b, by the active-set method.

    Columns enter one at a time, the one that helps most first; when an entry
    would turn negative, the step stops where it reaches 0 and its column leaves.
    """
    x = np.zeros(a.shape[1])
    free = np.zeros(a.shape[1], bool)
    tolerance = 1e-12 * max(np.abs(a).max(initial=0), 1) ** 2
    for _ in range(20 * a.shape[1] + 20):
        help_ = np.where(free, -np.inf, a.T @ (b - a @ x))
        if help_.max(initial=-np.inf) <= tolerance:
            break
        free[help_.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            falls = free & (best <= 0)
            if not falls.any():
                x = best
                break
            step = (x[falls] / np.maximum(x[falls] - best[falls], 1e-300)).min()
            x = x + step * (best - x)
            free &= x > 1e-15
            x[~free] = 0
            if not free.any():
                break
    return x


def least_variance_weights(returns: np.ndarray) -> np.ndarray:
    """Weights of at least 0 that sum to 1 and give the rows of ``returns`` (months x tickers) the least variance.

    The variance is the squared length of a weighted mean of the centred
    columns.  Asking the weights to sum to 1 by one more equation of a least
    squares problem scales its solution but keeps the proportions exact.
    """
    centred = returns - returns.mean(axis=0)
    size = np.sqrt((centred**2).sum(axis=0)).max(initial=0)
    if size == 0:
        return np.full(returns.shape[1], 1 / returns.shape[1])
    system = np.vstack([centred / size, np.ones(returns.shape[1])])
    x = non_negative_least_squares(system, np.append(np.zeros(len(returns)), 1.0))
    return x / x.sum()


def minimum_variance(rets: DataFrame, port_rets: DataFrame) -> DataFrame:
    """Least-variance weights of each portfolio's tickers, beside the variance at today's weights.

    ``rets`` has a return for every ticker of a portfolio in each month of
    ``port_rets``; other months are left out.  Portfolios with fewer than two
    months give no rows.  A ticker's returns travel as one array, and one task
    solves a whole portfolio, whose size its holdings and the lookback bound.
    """
    current = port_rets.groupBy("portfolio_id").agg(
        F.count(F.lit(1)).alias("months"), F.var_samp("portfolio_return").alias("current_variance")).filter("months >= 2")
    series = rets.join(port_rets.select("portfolio_id", "month"), ["portfolio_id", "month"]).groupBy("portfolio_id", "ticker").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("month", "ret"))), lambda m: m["ret"]).alias("rets"))

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ticker")
        returns = np.column_stack(rows.rets.to_list())
        weights = least_variance_weights(returns)
        return pd.DataFrame({"portfolio_id": rows.portfolio_id, "ticker": rows.ticker, "months": rows.months, "weight": weights,
                             "min_variance": (returns @ weights).var(ddof=1), "current_variance": rows.current_variance})

    return series.join(current, "portfolio_id").groupBy("portfolio_id").applyInPandas(
        solve, "portfolio_id long, ticker string, months long, weight double, min_variance double, current_variance double")
