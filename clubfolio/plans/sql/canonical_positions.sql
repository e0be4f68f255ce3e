-- Canonical position rows: non-blank rows of every export whose shares all parse.
WITH
rows AS (
  SELECT export_id, portfolio_id, exported_at,
         CAST(timezone('UTC', exported_at) AS DATE) AS as_of,
         sheet_row,
         upper(regexp_replace(coalesce(TICKER, ''), '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g')) AS ticker,
         regexp_replace(replace(SHARES, ',', ''), '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g') AS shares_text,
         SHARES AS raw_shares, STOCK AS name, SECTOR AS sector
  FROM position_sheets
),
parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(shares_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(shares_text AS DOUBLE) END AS shares,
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
)
SELECT p.export_id, p.sheet_row, p.portfolio_id, p.as_of, p.ticker, p.shares, p.name, p.sector
FROM parsed p JOIN status s USING (export_id)
WHERE s.junk_rows = 0 AND p.ticker <> ''
