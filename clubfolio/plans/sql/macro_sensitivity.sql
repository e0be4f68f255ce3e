-- Portfolio returns against the same month's change of each macro series.
WITH port AS ({{portfolio_monthly_returns}}),
panel AS ({{macro_monthly_panel}}),
changes AS (
  SELECT a.series_id, a.month, a.value - b.value AS change
  FROM panel a JOIN panel b ON b.series_id = a.series_id AND b.month = a.month - INTERVAL 1 MONTH
)
SELECT portfolio_id, series_id, count(*) AS months,
       CASE WHEN count(*) >= 3 AND min(change) < max(change) AND min(portfolio_return) < max(portfolio_return)
            THEN corr(portfolio_return, change) END AS correlation,
       CASE WHEN count(*) >= 3 AND min(change) < max(change) AND min(portfolio_return) < max(portfolio_return)
            THEN regr_slope(portfolio_return, change) END AS beta
FROM port JOIN changes USING (month) GROUP BY portfolio_id, series_id
