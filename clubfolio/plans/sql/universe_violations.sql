-- Blank tickers, unknown roles and conflicting roles in universe lists.
WITH uclean AS (
  SELECT portfolio_id, upper(regexp_replace(coalesce(ticker, ''), '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g')) AS ticker,
         upper(regexp_replace(role, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+', '', 'g')) AS crole, role AS raw_role, added_on
  FROM universe_entries
),
universe AS (
  SELECT portfolio_id, ticker, crole AS role, min(added_on) AS added_on
  FROM uclean WHERE ticker <> '' AND crole IN ('HOLDING', 'WATCHLIST', 'BENCHMARK')
  GROUP BY portfolio_id, ticker, crole
)
SELECT portfolio_id, 'blank_ticker' AS rule, CAST(NULL AS VARCHAR) AS ticker, CAST(NULL AS VARCHAR) AS detail, count(*) AS rows
FROM uclean WHERE ticker = '' GROUP BY portfolio_id
UNION ALL
SELECT portfolio_id, 'unknown_role', ticker, raw_role, count(*)
FROM uclean WHERE ticker <> '' AND NOT coalesce(crole IN ('HOLDING', 'WATCHLIST', 'BENCHMARK'), false)
GROUP BY portfolio_id, ticker, raw_role
UNION ALL
SELECT portfolio_id, 'conflicting_roles', ticker, string_agg(DISTINCT crole, ',' ORDER BY crole), count(*)
FROM uclean WHERE ticker <> '' AND crole IN ('HOLDING', 'WATCHLIST', 'BENCHMARK')
GROUP BY portfolio_id, ticker HAVING count(DISTINCT crole) >= 2
