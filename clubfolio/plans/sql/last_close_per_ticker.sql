-- Each ticker's last usable close on or before 2025-12-31.
WITH usable AS (
  SELECT upper(regexp_replace(coalesce(ticker, ''), '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g')) AS ticker, date, open, high, low, close, volume, fetched_at
  FROM price_bars WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, close DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM usable
),
closes AS (SELECT ticker, date, open, high, low, close, volume, fetched_at FROM ranked WHERE rn = 1),
mdays AS (SELECT DISTINCT date FROM usable)
SELECT ticker, max(date) AS close_date, arg_max(close, date) AS close, arg_max(fetched_at, date) AS fetched_at
FROM closes WHERE date <= DATE '2025-12-31' GROUP BY ticker
