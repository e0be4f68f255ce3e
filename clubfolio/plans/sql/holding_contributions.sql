-- Each holding's part in its portfolio's mean return and variance.
WITH port AS ({{portfolio_monthly_returns}}),
rets AS ({{ticker_monthly_returns}}),
weights AS (SELECT portfolio_id, ticker, sum(weight) AS weight FROM ({{holdings_valuation}}) GROUP BY ALL)
SELECT portfolio_id, ticker, count(*) AS months, any_value(weight) AS weight,
       any_value(weight) * avg(ret) AS return_contribution,
       CASE WHEN min(portfolio_return) < max(portfolio_return)
            THEN any_value(weight) * regr_slope(ret, portfolio_return) END AS risk_contribution
FROM port JOIN rets USING (portfolio_id, month) JOIN weights USING (portfolio_id, ticker)
GROUP BY portfolio_id, ticker
