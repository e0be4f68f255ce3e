-- The name and sector that most snapshot rows give each ticker.
WITH snaps AS ({{daily_snapshots}}),
votes AS (
  SELECT ticker, portfolio_id,
         nullif(regexp_replace(name, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g'), '') AS name,
         nullif(upper(regexp_replace(sector, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g')), '') AS sector
  FROM snaps
),
names AS (
  SELECT ticker, name, row_number() OVER (PARTITION BY ticker ORDER BY count(*) DESC, name) AS place
  FROM votes WHERE name IS NOT NULL GROUP BY ticker, name
),
sectors AS (
  SELECT ticker, sector, row_number() OVER (PARTITION BY ticker ORDER BY count(*) DESC, sector) AS place
  FROM votes WHERE sector IS NOT NULL GROUP BY ticker, sector
)
SELECT v.ticker, any_value(n.name) AS name, any_value(s.sector) AS sector,
       count(DISTINCT v.name) AS name_variants, count(DISTINCT v.sector) AS sector_variants,
       count(DISTINCT v.portfolio_id) AS portfolios
FROM votes v
LEFT JOIN names n ON n.ticker = v.ticker AND n.place = 1
LEFT JOIN sectors s ON s.ticker = v.ticker AND s.place = 1
GROUP BY v.ticker
