-- Monthly portfolio return against each benchmark of its universe.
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
latest_winner AS (
  SELECT portfolio_id, arg_max(export_id, (exported_at, export_id)) AS export_id,
         arg_max(as_of, (exported_at, export_id)) AS snapshot_date
  FROM passing WHERE as_of <= DATE '2025-12-31' GROUP BY portfolio_id
),
positions AS (
  SELECT p.portfolio_id, w.snapshot_date, p.ticker, p.shares, p.name, p.sector
  FROM parsed p JOIN latest_winner w USING (export_id) WHERE p.ticker <> ''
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
win AS (SELECT date FROM mdays WHERE date <= DATE '2025-12-31' ORDER BY date DESC LIMIT 5),
pos AS (SELECT portfolio_id, ticker, shares FROM positions),
hits AS (
  SELECT p.portfolio_id, max(c.date) AS price_date
  FROM pos p JOIN closes c ON c.ticker = p.ticker JOIN win w ON w.date = c.date
  GROUP BY p.portfolio_id
),
priced AS (
  SELECT p.portfolio_id, p.ticker, p.shares, h.price_date, c.close AS price
  FROM pos p LEFT JOIN hits h USING (portfolio_id)
  LEFT JOIN closes c ON c.ticker = p.ticker AND c.date = h.price_date
),
tot AS (
  SELECT portfolio_id, coalesce(sum(shares * price), 0) AS total,
         count(*) FILTER (WHERE price IS NULL) AS unpriced, bool_or(price_date IS NULL) AS no_prices
  FROM priced GROUP BY portfolio_id
),
hold AS (
  SELECT p.portfolio_id, DATE '2025-12-31' AS as_of, p.ticker, p.shares, p.price,
         p.shares * p.price AS value, p.shares * p.price / t.total AS weight
  FROM priced p JOIN tot t USING (portfolio_id)
  WHERE NOT t.no_prices AND t.unpriced = 0 AND t.total > 0
),
held AS (SELECT DISTINCT portfolio_id, ticker FROM hold),
bars AS (
  SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(close, date) AS close
  FROM closes WHERE date BETWEEN DATE '2021-01-01' AND DATE '2025-12-31' AND ticker IN (SELECT ticker FROM held)
  GROUP BY 1, 2
),
bb AS (SELECT h.portfolio_id, h.ticker, b.month, b.close FROM held h JOIN bars b USING (ticker)),
pm AS (
  SELECT portfolio_id, month, row_number() OVER (PARTITION BY portfolio_id ORDER BY month) AS seq
  FROM (SELECT DISTINCT portfolio_id, month FROM bb)
),
tr AS (
  SELECT b.portfolio_id, b.ticker, b.month, b.close, pm.seq,
         lag(b.close) OVER w AS pc, lag(pm.seq) OVER w AS ps
  FROM bb b JOIN pm USING (portfolio_id, month)
  WINDOW w AS (PARTITION BY b.portfolio_id, b.ticker ORDER BY b.month)
),
trets AS (SELECT portfolio_id, ticker, month, close / pc - 1 AS ret FROM tr WHERE ps = seq - 1),
wts AS (SELECT portfolio_id, ticker, sum(weight) AS weight FROM hold GROUP BY 1, 2),
nt AS (SELECT portfolio_id, count(*) AS n, coalesce(sum(weight), 0) AS wsum FROM wts GROUP BY 1),
pmr AS (
  SELECT r.portfolio_id, r.month, count(r.ret) AS n_ret, sum(w.weight * r.ret) AS portfolio_return
  FROM trets r JOIN wts w USING (portfolio_id, ticker) GROUP BY 1, 2
),
port AS (
  SELECT p.portfolio_id, p.month, p.portfolio_return
  FROM pmr p JOIN nt USING (portfolio_id) WHERE p.n_ret = nt.n AND abs(nt.wsum - 1) < 1e-6
),
uclean AS (
  SELECT portfolio_id, upper(regexp_replace(coalesce(ticker, ''), '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g')) AS ticker,
         upper(regexp_replace(role, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+', '', 'g')) AS crole, role AS raw_role, added_on
  FROM universe_entries
),
universe AS (
  SELECT portfolio_id, ticker, crole AS role, min(added_on) AS added_on
  FROM uclean WHERE ticker <> '' AND crole IN ('HOLDING', 'WATCHLIST', 'BENCHMARK')
  GROUP BY portfolio_id, ticker, crole
),
bench AS (SELECT DISTINCT portfolio_id, ticker AS benchmark FROM universe WHERE role = 'BENCHMARK'),
bb2 AS (SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(close, date) AS close
        FROM closes WHERE date <= DATE '2025-12-31' AND ticker IN (SELECT benchmark FROM bench) GROUP BY 1, 2),
br AS (SELECT a.ticker AS benchmark, a.month, a.close / b.close - 1 AS benchmark_return
       FROM bb2 a JOIN bb2 b ON b.ticker = a.ticker AND b.month = a.month - INTERVAL 1 MONTH)
SELECT p.portfolio_id, x.benchmark, p.month, p.portfolio_return, br.benchmark_return,
       p.portfolio_return - br.benchmark_return AS active_return
FROM port p JOIN bench x USING (portfolio_id) LEFT JOIN br ON br.benchmark = x.benchmark AND br.month = p.month
