-- Monthly return of the tickers with the highest growth from 13 to 2 months before, less that of the lowest.
WITH bars AS (SELECT ticker, month, close FROM ({{monthly_bars}})),
scored AS (
  SELECT a.month, a.ticker, c.close / d.close - 1 AS score, a.close / b.close - 1 AS ret
  FROM bars a
  JOIN bars b ON b.ticker = a.ticker AND b.month = a.month - INTERVAL 1 MONTH
  JOIN bars c ON c.ticker = a.ticker AND c.month = a.month - INTERVAL 2 MONTH
  JOIN bars d ON d.ticker = a.ticker AND d.month = a.month - INTERVAL 13 MONTH
),
placed AS (
  SELECT *, count(*) OVER (PARTITION BY month) AS tickers, row_number() OVER (PARTITION BY month ORDER BY score DESC, ticker) AS place
  FROM scored
),
ends AS (
  SELECT month, tickers, avg(ret) FILTER (WHERE place <= 3 * tickers // 10) AS winners_return,
         avg(ret) FILTER (WHERE place > tickers - 3 * tickers // 10) AS losers_return
  FROM placed WHERE tickers >= 10 GROUP BY month, tickers
)
SELECT month, tickers, winners_return, losers_return, winners_return - losers_return AS momentum FROM ends
