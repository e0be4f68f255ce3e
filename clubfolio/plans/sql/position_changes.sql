-- Trades implied by consecutive daily snapshots.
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
, winners AS (
  SELECT portfolio_id, as_of, arg_max(export_id, (exported_at, export_id)) AS export_id
  FROM passing GROUP BY portfolio_id, as_of
),
snaps AS (
  SELECT p.portfolio_id, p.as_of, p.ticker, p.shares
  FROM parsed p JOIN winners w USING (export_id) WHERE p.ticker <> ''
),
dates AS (
  SELECT portfolio_id, as_of, lag(as_of) OVER (PARTITION BY portfolio_id ORDER BY as_of) AS previous_as_of
  FROM (SELECT DISTINCT portfolio_id, as_of FROM snaps)
),
pairs AS (
  SELECT portfolio_id, as_of, previous_as_of FROM dates WHERE previous_as_of IS NOT NULL
),
cur AS (SELECT s.* , d.previous_as_of FROM snaps s JOIN pairs d USING (portfolio_id, as_of)),
prv AS (SELECT d.portfolio_id, d.as_of, d.previous_as_of, s.ticker, s.shares
        FROM snaps s JOIN pairs d ON s.portfolio_id = d.portfolio_id AND s.as_of = d.previous_as_of)
SELECT coalesce(c.portfolio_id, p.portfolio_id) AS portfolio_id,
       coalesce(c.as_of, p.as_of) AS as_of,
       coalesce(c.previous_as_of, p.previous_as_of) AS previous_as_of,
       coalesce(c.ticker, p.ticker) AS ticker,
       CASE WHEN p.ticker IS NULL THEN 'added' WHEN c.ticker IS NULL THEN 'removed' ELSE 'changed' END AS change,
       p.shares AS old_shares, c.shares AS new_shares
FROM cur c FULL OUTER JOIN prv p
  ON c.portfolio_id = p.portfolio_id AND c.as_of = p.as_of AND c.ticker = p.ticker
WHERE p.ticker IS NULL OR c.ticker IS NULL OR (c.shares IS DISTINCT FROM p.shares)
