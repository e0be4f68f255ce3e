-- Tracked tickers with a valid role; earliest added_on per portfolio, ticker and role.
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
SELECT portfolio_id, ticker, role, added_on FROM universe
