-- Clean monthly factor returns as fractions.
WITH hdr AS (
  SELECT list_transform(string_split(value, ','), lambda x: trim(x)) AS names
  FROM factor_lines WHERE starts_with(value, ',') ORDER BY line_no LIMIT 1
),
idx AS (
  SELECT list_position(names, 'Mkt-RF') AS i_mkt, list_position(names, 'SMB') AS i_smb,
         list_position(names, 'HML') AS i_hml, list_position(names, 'RF') AS i_rf FROM hdr
),
monthly AS (
  SELECT line_no, value, string_split(value, ',') AS parts
  FROM factor_lines WHERE regexp_matches(value, '^[0-9]{6},')
),
fields AS (
  SELECT line_no, value, left(value, 6) AS yyyymm,
         trim(parts[i_mkt]) AS a, trim(parts[i_smb]) AS b, trim(parts[i_hml]) AS c, trim(parts[i_rf]) AS d
  FROM monthly, idx
),
fparsed AS (
  SELECT *, regexp_full_match(coalesce(a, ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_full_match(coalesce(b, ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND regexp_full_match(coalesce(c, ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_full_match(coalesce(d, ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS ok
  FROM fields
),
factors AS (
  SELECT make_date(CAST(left(yyyymm, 4) AS INTEGER), CAST(right(yyyymm, 2) AS INTEGER), 1) AS month,
         CAST(a AS DOUBLE) / 100 AS mkt_rf, CAST(b AS DOUBLE) / 100 AS smb,
         CAST(c AS DOUBLE) / 100 AS hml, CAST(d AS DOUBLE) / 100 AS rf
  FROM fparsed WHERE ok
)
SELECT month, mkt_rf, smb, hml, rf FROM factors
