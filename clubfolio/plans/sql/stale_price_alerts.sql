-- Runs of three or more market days without a usable close of a held ticker, from a grid of tickers and days.
WITH bars AS (SELECT ticker, date FROM ({{current_bars}})),
days AS (SELECT date, row_number() OVER (ORDER BY date) AS no FROM (SELECT DISTINCT date FROM bars)),
held AS (SELECT ticker, count(DISTINCT portfolio_id) AS portfolios FROM ({{latest_positions}}) GROUP BY ticker),
firsts AS (SELECT h.ticker, portfolios, min(b.date) AS first_close FROM held h LEFT JOIN bars b USING (ticker) GROUP BY ALL),
grid AS (
  SELECT f.ticker, portfolios, d.date, d.no, b.date AS close_date,
         max(b.date) OVER (PARTITION BY f.ticker ORDER BY d.no) AS last_close_date
  FROM firsts f JOIN days d ON first_close IS NULL OR d.date >= first_close LEFT JOIN bars b ON b.ticker = f.ticker AND b.date = d.date
),
spells AS (
  SELECT ticker, portfolios, last_close_date, list(date ORDER BY date) AS missed FROM grid WHERE close_date IS NULL
  GROUP BY ticker, portfolios, last_close_date HAVING count(*) >= 3
)
SELECT ticker, missed[3] AS alert_date, last_close_date, len(missed) AS stale_days,
       (SELECT min(b.date) FROM bars b WHERE b.ticker = s.ticker AND b.date > s.last_close_date) AS resumed_on, portfolios
FROM spells s
