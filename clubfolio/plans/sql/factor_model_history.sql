-- Three-factor fit of every portfolio at each snapshot date with that day's weights.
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
),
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
hw2 AS (SELECT portfolio_id, as_of, ticker, sum(weight) AS weight FROM hist GROUP BY 1, 2, 3),
hs AS (
  SELECT DISTINCT portfolio_id, as_of,
         CASE WHEN day(CAST(as_of - INTERVAL 60 MONTH AS DATE)) = 1 THEN CAST(as_of - INTERVAL 60 MONTH AS DATE)
              ELSE CAST(date_trunc('month', as_of - INTERVAL 60 MONTH) + INTERVAL 1 MONTH AS DATE) END AS start
  FROM hist
),
hb AS (
  SELECT w.portfolio_id, w.as_of, w.ticker, CAST(date_trunc('month', c.date) AS DATE) AS month,
         arg_max(c.close, c.date) AS close
  FROM hw2 w JOIN hs s USING (portfolio_id, as_of)
  JOIN closes c ON c.ticker = w.ticker AND c.date BETWEEN s.start AND w.as_of
  GROUP BY 1, 2, 3, 4
),
hpm AS (
  SELECT portfolio_id, as_of, month, row_number() OVER (PARTITION BY portfolio_id, as_of ORDER BY month) AS seq
  FROM (SELECT DISTINCT portfolio_id, as_of, month FROM hb)
),
htr AS (
  SELECT b.portfolio_id, b.as_of, b.ticker, b.month, b.close, p.seq,
         lag(b.close) OVER w AS pc, lag(p.seq) OVER w AS ps
  FROM hb b JOIN hpm p USING (portfolio_id, as_of, month)
  WINDOW w AS (PARTITION BY b.portfolio_id, b.as_of, b.ticker ORDER BY b.month)
),
hrets AS (SELECT portfolio_id, as_of, ticker, month, close / pc - 1 AS ret FROM htr WHERE ps = seq - 1),
hn AS (SELECT portfolio_id, as_of, count(*) AS n, coalesce(sum(weight), 0) AS wsum FROM hw2 GROUP BY 1, 2),
hpmr AS (
  SELECT r.portfolio_id, r.as_of, r.month, count(r.ret) AS n_ret, sum(w.weight * r.ret) AS portfolio_return
  FROM hrets r JOIN hw2 w USING (portfolio_id, as_of, ticker) GROUP BY 1, 2, 3
),
hport AS (
  SELECT p.portfolio_id, p.as_of, p.month, p.portfolio_return
  FROM hpmr p JOIN hn USING (portfolio_id, as_of) WHERE p.n_ret = hn.n AND abs(hn.wsum - 1) < 1e-6
),
hreg AS (
  SELECT p.portfolio_id, p.as_of, p.month, p.portfolio_return - f.rf AS excess_return, f.mkt_rf, f.smb, f.hml
  FROM hport p JOIN factors f USING (month)
),
mom AS (
  SELECT portfolio_id, as_of, count(*) AS n, avg(excess_return) AS my, avg(mkt_rf) AS m1, avg(smb) AS m2, avg(hml) AS m3,
         var_pop(mkt_rf) AS c11, var_pop(smb) AS c22, var_pop(hml) AS c33,
         covar_pop(mkt_rf, smb) AS c12, covar_pop(mkt_rf, hml) AS c13, covar_pop(smb, hml) AS c23,
         covar_pop(mkt_rf, excess_return) AS cy1, covar_pop(smb, excess_return) AS cy2, covar_pop(hml, excess_return) AS cy3,
         var_pop(excess_return) AS vy
  FROM hreg GROUP BY portfolio_id, as_of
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
),
books AS (SELECT DISTINCT portfolio_id, as_of FROM hist),
f AS (
  SELECT b.portfolio_id, b.as_of, coalesce(x.n, 0) AS n_obs, coalesce(x.status, 'insufficient_data') AS status,
         x.b0, x.b1, x.b2, x.b3, x.se0, x.se1, x.se2, x.se3
  FROM books b LEFT JOIN fits x USING (portfolio_id, as_of)
)
SELECT portfolio_id, as_of, term, n_obs, coef, std_err, coef / std_err AS t_stat, status FROM (
  SELECT portfolio_id, as_of, 'alpha' AS term, n_obs, b0 AS coef, se0 AS std_err, status FROM f UNION ALL
  SELECT portfolio_id, as_of, 'mkt_rf', n_obs, b1, se1, status FROM f UNION ALL
  SELECT portfolio_id, as_of, 'smb', n_obs, b2, se2, status FROM f UNION ALL
  SELECT portfolio_id, as_of, 'hml', n_obs, b3, se3, status FROM f)
