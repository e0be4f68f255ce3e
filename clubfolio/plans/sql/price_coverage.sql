-- First and last date, share of market days with a price and longest gap per ticker.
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
num AS (SELECT date, row_number() OVER (ORDER BY date) AS day_no FROM mdays),
td AS (SELECT DISTINCT ticker, date FROM usable),
g AS (
  SELECT t.ticker, t.date, n.day_no, n.day_no - lag(n.day_no) OVER (PARTITION BY t.ticker ORDER BY n.day_no) - 1 AS gap
  FROM td t JOIN num n USING (date)
)
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS bars,
       max(day_no) - min(day_no) + 1 AS market_days,
       count(*) / (max(day_no) - min(day_no) + 1) AS coverage,
       coalesce(max(gap), 0) AS longest_gap
FROM g GROUP BY ticker
