-- Sales matched to the oldest purchases: overlapping ranges of running share counts.
WITH snaps AS (SELECT portfolio_id, as_of, ticker, shares FROM ({{daily_snapshots}}) WHERE as_of <= DATE '2025-12-31'),
closes AS (SELECT ticker, date, close FROM ({{current_bars}}) WHERE date <= DATE '2025-12-31'),
days AS (SELECT DISTINCT portfolio_id, as_of FROM snaps),
held AS (SELECT DISTINCT portfolio_id, ticker FROM snaps),
grid AS (
  SELECT d.portfolio_id, h.ticker, d.as_of, CASE WHEN s.ticker IS NULL THEN 0 ELSE s.shares END AS typed
  FROM days d JOIN held h USING (portfolio_id) LEFT JOIN snaps s USING (portfolio_id, ticker, as_of)
),
counts AS (
  SELECT *, coalesce(last_value(typed IGNORE NULLS) OVER (PARTITION BY portfolio_id, ticker ORDER BY as_of), 0) AS n FROM grid
),
changes AS (SELECT *, n - lag(n, 1, 0) OVER (PARTITION BY portfolio_id, ticker ORDER BY as_of) AS d FROM counts),
buys AS (
  SELECT portfolio_id, ticker, as_of AS bought_on, d, sum(d) OVER (PARTITION BY portfolio_id, ticker ORDER BY as_of) AS upto
  FROM changes WHERE d > 0
),
sales AS (
  SELECT portfolio_id, ticker, as_of AS sold_on, -d AS d, sum(-d) OVER (PARTITION BY portfolio_id, ticker ORDER BY as_of) AS upto
  FROM changes WHERE d < 0
),
lots AS (
  SELECT portfolio_id, ticker, sold_on, bought_on, least(b.upto, s.upto) - greatest(b.upto - b.d, s.upto - s.d) AS shares
  FROM buys b JOIN sales s USING (portfolio_id, ticker)
)
SELECT l.portfolio_id, l.ticker, sold_on, bought_on, shares, shares * p.close AS cost, shares * q.close AS proceeds,
       shares * q.close - shares * p.close AS gain
FROM lots l
ASOF LEFT JOIN closes p ON l.ticker = p.ticker AND l.bought_on >= p.date
ASOF LEFT JOIN closes q ON l.ticker = q.ticker AND l.sold_on >= q.date
WHERE shares >= 1e-6
