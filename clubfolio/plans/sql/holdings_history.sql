-- Every daily snapshot valued at its own date.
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
day_winner AS (
  SELECT portfolio_id, as_of, arg_max(export_id, (exported_at, export_id)) AS export_id
  FROM passing GROUP BY portfolio_id, as_of
),
snaps AS (
  SELECT p.portfolio_id, p.as_of, p.ticker, p.shares, p.name, p.sector
  FROM parsed p JOIN day_winner w USING (export_id) WHERE p.ticker <> ''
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
asofs AS (SELECT DISTINCT as_of FROM snaps),
hw AS (
  SELECT as_of, date FROM (
    SELECT a.as_of, m.date, row_number() OVER (PARTITION BY a.as_of ORDER BY m.date DESC) AS r
    FROM asofs a JOIN mdays m ON m.date <= a.as_of) WHERE r <= 5
),
hhits AS (
  SELECT s.portfolio_id, s.as_of, max(c.date) AS price_date
  FROM snaps s JOIN hw w ON w.as_of = s.as_of JOIN closes c ON c.ticker = s.ticker AND c.date = w.date
  GROUP BY 1, 2
),
hpriced AS (
  SELECT s.portfolio_id, s.as_of, s.ticker, s.shares, s.sector, h.price_date, c.close AS price
  FROM snaps s LEFT JOIN hhits h USING (portfolio_id, as_of)
  LEFT JOIN closes c ON c.ticker = s.ticker AND c.date = h.price_date
),
htot AS (
  SELECT portfolio_id, as_of, coalesce(sum(shares * price), 0) AS total,
         count(*) FILTER (WHERE price IS NULL) AS unpriced, bool_or(price_date IS NULL) AS no_prices
  FROM hpriced GROUP BY 1, 2
),
hist AS (
  SELECT p.portfolio_id, p.as_of, p.ticker, p.shares, p.price, p.shares * p.price AS value,
         p.shares * p.price / t.total AS weight, p.sector
  FROM hpriced p JOIN htot t USING (portfolio_id, as_of)
  WHERE NOT t.no_prices AND t.unpriced = 0 AND t.total > 0
)
SELECT portfolio_id, as_of, ticker, shares, price, value, weight FROM hist
