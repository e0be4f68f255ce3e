-- Account statements: what each portfolio's holdings are worth at month ends and on the days they change.
WITH snaps AS (SELECT portfolio_id, as_of, ticker, shares FROM ({{daily_snapshots}}) WHERE as_of <= DATE '2025-12-31'),
closes AS (SELECT ticker, date, close FROM ({{current_bars}}) WHERE date <= DATE '2025-12-31'),
days AS (SELECT portfolio_id, as_of, lag(as_of) OVER (PARTITION BY portfolio_id ORDER BY as_of) AS before FROM (SELECT DISTINCT portfolio_id, as_of FROM snaps)),
held AS (SELECT DISTINCT portfolio_id, ticker FROM snaps),
counts AS (
  SELECT d.portfolio_id, h.ticker, d.as_of,
         coalesce(last_value(CASE WHEN s.ticker IS NULL THEN 0 ELSE s.shares END IGNORE NULLS)
                  OVER (PARTITION BY d.portfolio_id, h.ticker ORDER BY d.as_of), 0) AS n
  FROM days d JOIN held h USING (portfolio_id) LEFT JOIN snaps s USING (portfolio_id, ticker, as_of)
),
months AS (
  SELECT portfolio_id, unnest(generate_series(date_trunc('month', min(as_of)), DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month
  FROM days GROUP BY portfolio_id
),
ends AS (
  SELECT m.portfolio_id, m.month, least(last_day(m.month), DATE '2025-12-31') AS day, max(d.as_of) AS as_of
  FROM months m JOIN days d ON d.portfolio_id = m.portfolio_id AND d.as_of <= last_day(m.month) GROUP BY ALL
),
worth AS (
  SELECT e.portfolio_id, e.month, 'closing' AS kind, c.ticker, c.n, e.day FROM ends e JOIN counts c USING (portfolio_id, as_of)
  UNION ALL
  SELECT d.portfolio_id, date_trunc('month', d.as_of)::DATE, 'traded', c.ticker, c.n, d.as_of FROM days d JOIN counts c USING (portfolio_id, as_of)
  UNION ALL
  SELECT d.portfolio_id, date_trunc('month', d.as_of)::DATE, 'traded', c.ticker, -c.n, d.as_of
  FROM days d JOIN counts c ON c.portfolio_id = d.portfolio_id AND c.as_of = d.before
),
sums AS (
  SELECT portfolio_id, month, sum(CASE WHEN kind = 'closing' THEN n * coalesce(close, 0) ELSE 0 END) AS closing_value,
         sum(CASE WHEN kind = 'traded' THEN n * coalesce(close, 0) ELSE 0 END) AS net_purchases
  FROM worth w ASOF LEFT JOIN closes c ON w.ticker = c.ticker AND w.day >= c.date GROUP BY ALL
)
SELECT portfolio_id, month, opening_value, net_purchases, closing_value - opening_value - net_purchases AS gain, closing_value
FROM (SELECT *, lag(closing_value, 1, 0) OVER (PARTITION BY portfolio_id ORDER BY month) AS opening_value FROM sums)
