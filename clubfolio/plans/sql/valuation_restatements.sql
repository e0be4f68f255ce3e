-- Snapshot values from the deliveries known on the day against values from all deliveries.
WITH snaps AS ({{daily_snapshots}}),
usable AS ({{usable_deliveries}}),
known AS (
  SELECT a.as_of, u.ticker, u.date, arg_max(u.close, (u.fetched_at, u.close)) AS close
  FROM (SELECT DISTINCT as_of FROM snaps) a
  JOIN usable u ON u.date <= a.as_of AND u.date > a.as_of - 60 AND CAST(timezone('UTC', u.fetched_at) AS DATE) <= a.as_of
  GROUP BY ALL
),
days AS (
  SELECT as_of, date FROM (SELECT DISTINCT as_of, date FROM known)
  QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY date DESC) <= 5
),
price_dates AS (
  SELECT s.portfolio_id, s.as_of, max(k.date) AS price_date
  FROM snaps s JOIN known k USING (as_of, ticker) JOIN days d ON d.as_of = k.as_of AND d.date = k.date
  GROUP BY ALL
),
past AS (
  SELECT s.portfolio_id, s.as_of, sum(s.shares * k.close) AS value_then
  FROM snaps s JOIN price_dates p USING (portfolio_id, as_of)
  LEFT JOIN known k ON k.as_of = s.as_of AND k.ticker = s.ticker AND k.date = p.price_date
  GROUP BY ALL HAVING count(*) = count(k.close) AND sum(s.shares * k.close) > 0
),
present AS (SELECT portfolio_id, as_of, sum(value) AS value_now FROM ({{holdings_history}}) GROUP BY ALL)
SELECT portfolio_id, as_of, value_then, value_now, value_now / value_then AS ratio
FROM past FULL JOIN present USING (portfolio_id, as_of)
