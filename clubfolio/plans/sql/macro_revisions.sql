-- Macro observations published in two or more vintages.
WITH g AS (
  SELECT series_id, observation_date, count(*) AS vintages, min(vintage_date) AS first_vintage, max(vintage_date) AS latest_vintage,
         arg_min(value, vintage_date) AS first_value, arg_max(value, vintage_date) AS latest_value
  FROM macro_observations GROUP BY 1, 2 HAVING count(*) >= 2
),
t AS (SELECT *, regexp_replace(first_value, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g') AS fv, regexp_replace(latest_value, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g') AS lv FROM g)
SELECT series_id, observation_date, vintages, first_vintage, latest_vintage, first_value, latest_value,
       NOT CASE WHEN fv = '.' AND lv = '.' THEN true
                WHEN fv = '.' OR lv = '.' THEN false
                WHEN regexp_full_match(fv, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_full_match(lv, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(fv AS DOUBLE) = CAST(lv AS DOUBLE)
                ELSE fv = lv END AS changed
FROM t
