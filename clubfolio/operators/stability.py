"""How far a fitted factor model can be trusted: months at which its loadings changed, and resampled intervals for alpha.

Both work on the months of one portfolio at a time, at most the lookback.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubfolio.operators.regression import FACTORS, group_fit


def cut_into_segments(x: np.ndarray, y: np.ndarray, shortest: int, penalty: float | None = None) -> list[int]:
    """First rows of the segments whose separate least-squares fits cost the least.

    The cost is the sum of the segments' squared residuals and, for each further
    segment, ``penalty`` (5 ln n by default) times the residual variance of one
    fit to all rows.  The cheapest way to cut the first rows is extended by one
    segment at a time; equal costs go to fewer segments.
    """
    n = len(y)
    if n < shortest:
        return []

    def misfit(i: int, j: int) -> float:
        return float(((y[i:j] - x[i:j] @ np.linalg.lstsq(x[i:j], y[i:j], rcond=None)[0]) ** 2).sum())

    price = (5 * math.log(n) if penalty is None else penalty) * misfit(0, n) / (n - x.shape[1])
    best = {0: (0.0, 0, [])}
    for stop in range(shortest, n + 1):
        ways = [(best[start][0] + misfit(start, stop) + (price if start else 0.0), best[start][1] + 1, start)
                for start in best if start <= stop - shortest]
        cost, count, start = min(ways)
        best[stop] = cost, count, [*best[start][2], start]
    return best[n][2]


def loading_breaks(rows: DataFrame, shortest: int = 12, penalty: float | None = None) -> DataFrame:
    """Each portfolio's segments of steady loadings: first_month, last_month, n_obs, alpha, b_mkt, b_smb and b_hml.

    ``rows`` are monthly excess returns with their factors.  Coefficients are
    null where the factors are collinear; portfolios with fewer than
    ``shortest`` rows give none.
    """
    def label(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("month", ignore_index=True)
        x = np.column_stack([np.ones(len(months)), months[list(FACTORS)]])
        starts = cut_into_segments(x, months.excess_return.to_numpy(), shortest, penalty)
        if not starts:
            return months.head(0).assign(first_month=months.month.head(0))
        segment = np.searchsorted(starts, np.arange(len(months)), "right") - 1
        return months.assign(first_month=months.month.to_numpy()[np.array(starts)[segment]])

    columns = ["portfolio_id", "month", "excess_return", *FACTORS]
    labelled = rows.select(columns).groupBy("portfolio_id").applyInPandas(
        label, "portfolio_id long, month date, excess_return double, mkt_rf double, smb double, hml double, first_month date")
    keys = ["portfolio_id", "first_month"]
    # One fit takes all rows of a segment, and its last month comes from the same rows.
    fits = group_fit(labelled, keys)
    last = labelled.groupBy(*keys).agg(F.max("month").alias("last_month"))
    return fits.join(last, keys).select(
        *keys, "last_month", F.col("n").cast("long").alias("n_obs"), F.col("b0").alias("alpha"), F.col("b1").alias("b_mkt"),
        F.col("b2").alias("b_smb"), F.col("b3").alias("b_hml"))


def resampled_alphas(x: np.ndarray, y: np.ndarray, resamples: int, block: int, seed: int) -> np.ndarray:
    """Intercepts of fits to resamples, each made of blocks of successive rows that may run over the end to the first row."""
    n = len(y)
    starts = np.random.default_rng(seed).integers(0, n, (resamples, -(-n // block)))
    rows = ((starts[:, :, None] + np.arange(block)) % n).reshape(resamples, -1)[:, :n]
    xs, ys = x[rows], y[rows]
    means, level = xs.mean(axis=1), ys.mean(axis=1)
    xs, ys = xs - means[:, None], ys - level[:, None]
    cov = np.einsum("rni,rnj->rij", xs, xs) / n
    sizes = np.einsum("rii->ri", cov).prod(axis=1)
    good = (sizes > 0) & (np.linalg.det(cov) >= 1e-12 * sizes)
    slopes = np.linalg.solve(cov[good], np.einsum("rni,rn->ri", xs, ys)[good][:, :, None] / n)[:, :, 0]
    return level[good] - (means[good] * slopes).sum(axis=1)


def alpha_intervals(rows: DataFrame, fits: DataFrame, resamples: int = 8000, block: int = 6, least: int = 24, seed: int = 1) -> DataFrame:
    """95 % intervals for alpha from resampled blocks of months: portfolio_id, n_obs, alpha, ci_low and ci_high.

    Blocks keep what successive months have in common, so residuals need be
    neither normal nor independent.  Only fits with status 'ok' and ``least``
    rows count.  Every portfolio draws the same blocks for its number of months,
    so a rerun gives the same intervals whatever else the table holds.
    """
    fitted = fits.filter((F.col("status") == "ok") & (F.col("n") >= least)).select("portfolio_id", F.col("b0").alias("alpha"))

    def interval(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("month")
        alphas = resampled_alphas(months[list(FACTORS)].to_numpy(), months.excess_return.to_numpy(), resamples, block, seed)
        low, high = np.quantile(alphas, [0.025, 0.975])
        return pd.DataFrame({"portfolio_id": months.portfolio_id.head(1), "n_obs": len(months), "alpha": months.alpha.head(1),
                             "ci_low": low, "ci_high": high})

    return rows.select("portfolio_id", "month", "excess_return", *FACTORS).join(fitted, "portfolio_id").groupBy("portfolio_id").applyInPandas(
        interval, "portfolio_id long, n_obs long, alpha double, ci_low double, ci_high double")
