-- What all portfolios hold by month, sector and role: one SELECT for each level.
WITH history AS (SELECT *, date_trunc('month', as_of)::DATE AS month FROM ({{holdings_history}})),
last AS (SELECT portfolio_id, month, max(as_of) AS as_of FROM history GROUP BY ALL),
roles AS (SELECT portfolio_id, ticker, min(role) AS role FROM ({{clean_universe}}) GROUP BY ALL),
sectors AS (
  SELECT portfolio_id, as_of, ticker, nullif(upper(regexp_replace(sector, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g')), '') AS sector
  FROM ({{daily_snapshots}})
),
rows AS (
  SELECT h.month, s.sector, r.role, h.portfolio_id, h.value
  FROM history h JOIN last USING (portfolio_id, month, as_of) JOIN sectors s USING (portfolio_id, as_of, ticker)
  LEFT JOIN roles r ON r.portfolio_id = h.portfolio_id AND r.ticker = h.ticker
),
levels AS (
  SELECT month, 'sector_role' AS level, sector, role, count(DISTINCT portfolio_id) AS portfolios, count(*) AS positions, coalesce(sum(value), 0) AS value FROM rows GROUP BY ALL
  UNION ALL SELECT month, 'sector', sector, NULL, count(DISTINCT portfolio_id), count(*), coalesce(sum(value), 0) FROM rows GROUP BY month, sector
  UNION ALL SELECT month, 'role', NULL, role, count(DISTINCT portfolio_id), count(*), coalesce(sum(value), 0) FROM rows GROUP BY month, role
  UNION ALL SELECT month, 'total', NULL, NULL, count(DISTINCT portfolio_id), count(*), coalesce(sum(value), 0) FROM rows GROUP BY month
)
SELECT l.month, l.level, l.sector, l.role, l.portfolios, l.positions, l.value, l.value / t.value AS weight
FROM levels l JOIN levels t ON t.month = l.month AND t.level = 'total'
