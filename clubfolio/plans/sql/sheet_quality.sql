-- Per-export data-quality counts of the raw holdings sheets.
WITH cells AS (
  SELECT export_id, portfolio_id, TICKER, SHARES,
         regexp_replace(TICKER, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g') AS t_stripped,
         regexp_replace(SHARES, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g') AS s_stripped,
         regexp_replace(replace(SHARES, ',', ''), '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g') AS s_text
  FROM position_sheets
),
flags AS (
  SELECT *,
         coalesce(t_stripped = '', true) AS blank,
         CASE WHEN coalesce(t_stripped = '', true) THEN NULL ELSE upper(t_stripped) END AS clean_tkr,
         CASE WHEN regexp_full_match(s_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(s_text AS DOUBLE) END AS num_shares,
         coalesce(s_text <> '' AND NOT regexp_full_match(s_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AS junk
  FROM cells
)
SELECT export_id, portfolio_id,
       count(*) AS rows,
       count(*) FILTER (WHERE blank) AS blank_rows,
       count(*) FILTER (WHERE NOT blank AND t_stripped <> TICKER) AS padded_tickers,
       count(*) FILTER (WHERE NOT blank AND regexp_matches(TICKER, '\p{Ll}')) AS lower_case_tickers,
       count(*) FILTER (WHERE coalesce(s_stripped = '', true)) AS empty_shares,
       count(*) FILTER (WHERE junk) AS junk_shares,
       count(*) FILTER (WHERE NOT blank) - count(DISTINCT clean_tkr) AS duplicate_rows,
       (count(*) FILTER (WHERE junk) = 0
        AND count(*) FILTER (WHERE NOT blank) > 0
        AND count(*) FILTER (WHERE NOT blank) - count(DISTINCT clean_tkr) = 0
        AND count(*) FILTER (WHERE NOT blank AND num_shares < 0) = 0) AS passed
FROM flags GROUP BY export_id, portfolio_id
