"""Approximate answers stay within their stated error against exact ones."""

import bisect
import math

import pytest

from clubfolio.functions.text import UNICODE_SPACE
from clubfolio.plans import prices
from tests.compare import duckdb_result

EXACT_RETURNS = f"""
WITH u AS (
  SELECT upper(regexp_replace(coalesce(ticker, ''), '^{UNICODE_SPACE}+|{UNICODE_SPACE}+$', '', 'g')) AS t,
         date, close, fetched_at
  FROM price_bars WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0
),
c AS (SELECT t, date, arg_max(close, (fetched_at, close)) AS close FROM u GROUP BY t, date)
SELECT t AS ticker, close / lag(close) OVER (PARTITION BY t ORDER BY date) - 1 AS ret FROM c
"""


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_return_quantiles_within_rank_error(spark, data_dir_for, folder):
    d = data_dir_for(folder)
    exact = duckdb_result(d, EXACT_RETURNS).dropna()
    by_ticker = {t: sorted(g["ret"]) for t, g in exact.groupby("ticker")}
    for r in prices.approx_return_quantiles(spark, d).collect():
        values = by_ticker[r.ticker]
        n = len(values)
        assert r.n_returns == n
        for p, est in ((0.01, r.p01), (0.05, r.p05), (0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo = bisect.bisect_left(values, est) + 1
            hi = bisect.bisect_right(values, est)
            assert lo <= hi, f"{r.ticker}: {est} is not one of its returns"
            target = p * n
            err = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert err <= 0.01 * n + 1, f"{r.ticker} p={p}: rank error {err} for n={n}"
