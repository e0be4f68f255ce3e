-- Tickers held but not tracked as HOLDING, or tracked as HOLDING but not held.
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
uclean AS (
  SELECT portfolio_id, upper(regexp_replace(coalesce(ticker, ''), '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g')) AS ticker,
         upper(regexp_replace(role, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+', '', 'g')) AS crole, role AS raw_role, added_on
  FROM universe_entries
),
universe AS (
  SELECT portfolio_id, ticker, crole AS role, min(added_on) AS added_on
  FROM uclean WHERE ticker <> '' AND crole IN ('HOLDING', 'WATCHLIST', 'BENCHMARK')
  GROUP BY portfolio_id, ticker, crole
),
h AS (SELECT DISTINCT portfolio_id, ticker FROM positions),
t AS (SELECT DISTINCT portfolio_id, ticker FROM universe WHERE role = 'HOLDING')
SELECT portfolio_id, ticker, 'held_not_tracked' AS status FROM (SELECT * FROM h EXCEPT SELECT * FROM t)
UNION ALL
SELECT portfolio_id, ticker, 'tracked_not_held' FROM (SELECT * FROM t EXCEPT SELECT * FROM h)
