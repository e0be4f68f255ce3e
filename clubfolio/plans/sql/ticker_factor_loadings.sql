-- Three-factor loadings of every ticker over the five-year lookback.
WITH usable AS (
  SELECT upper(regexp_replace(coalesce(ticker, ''), '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g')) AS ticker, date, open, high, low, close, volume, fetched_at
  FROM price_bars WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, close DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM usable
),
closes AS (SELECT ticker, date, open, high, low, close, volume, fetched_at FROM ranked WHERE rn = 1),
mdays AS (SELECT DISTINCT date FROM usable),
hdr AS (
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
),
tb AS (SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(close, date) AS close
       FROM closes WHERE date BETWEEN DATE '2021-01-01' AND DATE '2025-12-31' GROUP BY 1, 2),
tr AS (SELECT a.ticker, a.month, a.close / b.close - 1 AS ret FROM tb a JOIN tb b ON b.ticker = a.ticker AND b.month = a.month - INTERVAL 1 MONTH),
rows AS (SELECT t.ticker, t.month, t.ret - f.rf AS excess_return, f.mkt_rf, f.smb, f.hml FROM tr t JOIN factors f USING (month)),
mom AS (
  SELECT ticker, count(*) AS n, avg(excess_return) AS my, avg(mkt_rf) AS m1, avg(smb) AS m2, avg(hml) AS m3,
         var_pop(mkt_rf) AS c11, var_pop(smb) AS c22, var_pop(hml) AS c33,
         covar_pop(mkt_rf, smb) AS c12, covar_pop(mkt_rf, hml) AS c13, covar_pop(smb, hml) AS c23,
         covar_pop(mkt_rf, excess_return) AS cy1, covar_pop(smb, excess_return) AS cy2, covar_pop(hml, excess_return) AS cy3,
         var_pop(excess_return) AS vy
  FROM rows GROUP BY ticker
),
det AS (
  SELECT *, c11 * (c22 * c33 - c23 * c23) - c12 * (c12 * c33 - c23 * c13) + c13 * (c12 * c23 - c22 * c13) AS dt,
         c11 * c22 * c33 AS prod
  FROM mom
),
st AS (
  SELECT *, CASE WHEN n <= 4 THEN 'insufficient_data'
                 WHEN prod <= 0 OR dt < 1e-12 * prod THEN 'collinear' ELSE 'ok' END AS status
  FROM det
),
inv AS (
  SELECT *, CASE WHEN status = 'ok' THEN (c22 * c33 - c23 * c23) / dt END AS i11,
            CASE WHEN status = 'ok' THEN (c13 * c23 - c12 * c33) / dt END AS i12,
            CASE WHEN status = 'ok' THEN (c12 * c23 - c13 * c22) / dt END AS i13,
            CASE WHEN status = 'ok' THEN (c11 * c33 - c13 * c13) / dt END AS i22,
            CASE WHEN status = 'ok' THEN (c12 * c13 - c11 * c23) / dt END AS i23,
            CASE WHEN status = 'ok' THEN (c11 * c22 - c12 * c12) / dt END AS i33
  FROM st
),
coef AS (
  SELECT *, i11 * cy1 + i12 * cy2 + i13 * cy3 AS b1, i12 * cy1 + i22 * cy2 + i23 * cy3 AS b2,
            i13 * cy1 + i23 * cy2 + i33 * cy3 AS b3
  FROM inv
),
fit AS (
  SELECT *, my - m1 * b1 - m2 * b2 - m3 * b3 AS b0,
         CASE WHEN status = 'ok' THEN n * vy END AS sst,
         greatest(CASE WHEN status = 'ok' THEN n * vy END - n * (b1 * cy1 + b2 * cy2 + b3 * cy3), 0) AS ssr
  FROM coef
),
fit2 AS (
  SELECT *, ssr / (n - 4) AS s2,
         m1 * m1 * i11 + m2 * m2 * i22 + m3 * m3 * i33 + 2 * (m1 * m2 * i12 + m1 * m3 * i13 + m2 * m3 * i23) AS quad
  FROM fit
),
fits AS (
  SELECT *, sqrt(s2 / n * (1 + quad)) AS se0, sqrt(s2 / n * i11) AS se1, sqrt(s2 / n * i22) AS se2,
         sqrt(s2 / n * i33) AS se3, sst - ssr AS ess
  FROM fit2
)
SELECT ticker, n AS n_obs, b0 AS alpha, b1 AS b_mkt, b2 AS b_smb, b3 AS b_hml,
       CASE WHEN status = 'ok' THEN ess / sst END AS r2, status FROM fits
