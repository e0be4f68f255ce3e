-- Current positions valued at each ticker's latest close on or before 2025-12-31.
WITH rows AS (
  SELECT export_id, portfolio_id, exported_at,
         CAST(timezone('UTC', exported_at) AS DATE) AS as_of, sheet_row,
         upper(regexp_replace(coalesce(TICKER, ''), '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g')) AS ticker,
         regexp_replace(replace(SHARES, ',', ''), '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g') AS shares_text,
         SHARES AS raw_shares, STOCK AS name, SECTOR AS sector
  FROM position_sheets
),
parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(shares_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(shares_text AS DOUBLE) END AS shares,
         coalesce(shares_text <> '' AND NOT regexp_full_match(shares_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AS junk
  FROM rows
),
status AS (
  SELECT export_id, portfolio_id, exported_at, as_of,
         sum(CASE WHEN junk THEN 1 ELSE 0 END) AS junk_rows,
         sum(CASE WHEN ticker <> '' THEN 1 ELSE 0 END) AS nonblank_rows,
         count(*) FILTER (WHERE ticker <> '') - count(DISTINCT ticker) FILTER (WHERE ticker <> '') AS dup_rows,
         sum(CASE WHEN ticker <> '' AND shares < 0 THEN 1 ELSE 0 END) AS negative_rows
  FROM parsed GROUP BY export_id, portfolio_id, exported_at, as_of
),
passing AS (
  SELECT * FROM status WHERE junk_rows = 0 AND nonblank_rows > 0 AND dup_rows = 0 AND negative_rows = 0
),
latest_winner AS (
  SELECT portfolio_id, arg_max(export_id, (exported_at, export_id)) AS export_id,
         arg_max(as_of, (exported_at, export_id)) AS snapshot_date
  FROM passing WHERE as_of <= DATE '2025-12-31' GROUP BY portfolio_id
),
positions AS (
  SELECT p.portfolio_id, w.snapshot_date, p.ticker, p.shares, p.name, p.sector
  FROM parsed p JOIN latest_winner w USING (export_id) WHERE p.ticker <> ''
),
usable AS (
  SELECT upper(regexp_replace(coalesce(ticker, ''), '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g')) AS ticker, date, open, high, low, close, volume, fetched_at
  FROM price_bars WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, close DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM usable
),
closes AS (SELECT ticker, date, open, high, low, close, volume, fetched_at FROM ranked WHERE rn = 1),
mdays AS (SELECT DISTINCT date FROM usable),
last AS (SELECT ticker, max(date) AS price_date, arg_max(close, date) AS price FROM closes WHERE date <= DATE '2025-12-31' GROUP BY ticker),
pr AS (SELECT p.portfolio_id, p.ticker, p.shares, l.price_date, l.price FROM positions p LEFT JOIN last l USING (ticker)),
tt AS (SELECT portfolio_id, coalesce(sum(shares * price), 0) AS total, count(*) FILTER (WHERE price IS NULL) AS unpriced FROM pr GROUP BY 1)
SELECT p.portfolio_id, p.ticker, p.shares, p.price_date, p.price,
       p.shares * p.price AS value, p.shares * p.price / t.total AS weight
FROM pr p JOIN tt t USING (portfolio_id) WHERE t.unpriced = 0 AND t.total > 0
