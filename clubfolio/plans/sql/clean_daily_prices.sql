-- One current bar per tracked ticker and day in 2019-2025.
WITH usable AS (
  SELECT upper(regexp_replace(coalesce(ticker, ''), '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g')) AS ticker, date, open, high, low, close, volume, fetched_at
  FROM price_bars WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, close DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM usable
),
closes AS (SELECT ticker, date, open, high, low, close, volume, fetched_at FROM ranked WHERE rn = 1),
mdays AS (SELECT DISTINCT date FROM usable),
uclean AS (
  SELECT portfolio_id, upper(regexp_replace(coalesce(ticker, ''), '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g')) AS ticker,
         upper(regexp_replace(role, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+', '', 'g')) AS crole, role AS raw_role, added_on
  FROM universe_entries
),
universe AS (
  SELECT portfolio_id, ticker, crole AS role, min(added_on) AS added_on
  FROM uclean WHERE ticker <> '' AND crole IN ('HOLDING', 'WATCHLIST', 'BENCHMARK')
  GROUP BY portfolio_id, ticker, crole
)
SELECT ticker, date, open, high, low, close, volume, fetched_at FROM closes
WHERE date BETWEEN DATE '2019-01-01' AND DATE '2025-12-31'
  AND ticker IN (SELECT ticker FROM universe)
