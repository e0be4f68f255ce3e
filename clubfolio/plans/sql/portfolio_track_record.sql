-- What each snapshot's positions earned until the next snapshot or the end of 2025.
WITH snaps AS ({{daily_snapshots}}),
closes AS (
  SELECT ticker, date, arg_max(close, (fetched_at, close)) AS close FROM ({{usable_deliveries}}) GROUP BY ticker, date
),
days AS (SELECT DISTINCT portfolio_id, as_of FROM snaps WHERE as_of <= DATE '2025-12-31'),
periods AS (
  SELECT portfolio_id, as_of AS period_start,
         coalesce(lead(as_of) OVER (PARTITION BY portfolio_id ORDER BY as_of), DATE '2025-12-31') AS period_end
  FROM days
),
held AS (
  SELECT p.*, s.ticker, s.shares FROM periods p
  JOIN snaps s ON s.portfolio_id = p.portfolio_id AND s.as_of = p.period_start WHERE period_start < period_end
),
priced AS (
  SELECT h.*, a.close AS first_price, b.close AS last_price FROM held h
  ASOF LEFT JOIN closes a ON a.ticker = h.ticker AND a.date <= h.period_start
  ASOF LEFT JOIN closes b ON b.ticker = h.ticker AND b.date <= h.period_end
),
sums AS (
  SELECT portfolio_id, period_start, period_end, count(*) FILTER (WHERE first_price IS NULL) AS unpriced,
         coalesce(sum(shares * first_price), 0) AS start_value,
         coalesce(sum(shares * last_price) FILTER (WHERE first_price IS NOT NULL), 0) AS end_value
  FROM priced GROUP BY ALL
),
grown AS (SELECT *, end_value / nullif(start_value, 0) AS growth FROM sums)
SELECT *, coalesce(product(growth) OVER (PARTITION BY portfolio_id ORDER BY period_start), 1) AS index_value FROM grown
