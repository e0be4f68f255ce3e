-- Current numeric value per macro series and observation date.
WITH cur AS (
  SELECT series_id, observation_date, arg_max(vintage_date, vintage_date) AS vintage_date,
         arg_max(value, vintage_date) AS value
  FROM macro_observations GROUP BY series_id, observation_date
),
clean AS (
  SELECT series_id,
         CASE WHEN regexp_full_match(observation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(observation_date, '%Y-%m-%d')::DATE END AS date,
         CASE WHEN regexp_full_match(regexp_replace(value, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(value, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g') AS DOUBLE) END AS value,
         vintage_date
  FROM cur
),
series AS (SELECT * FROM clean WHERE date IS NOT NULL AND value IS NOT NULL)
SELECT series_id, date, value, vintage_date FROM series
