-- Per-ticker data-quality profile of the raw vendor feed.
WITH raw AS (SELECT *, upper(regexp_replace(coalesce(ticker, ''), '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g')) AS ct FROM price_bars),
d AS (
  SELECT ct, count(*) AS n FROM (SELECT DISTINCT ticker, date, open, high, low, close, volume, fetched_at, ct FROM raw) GROUP BY ct
),
rev AS (
  SELECT ct, count(*) AS revised_bars FROM (
    SELECT ct, date FROM raw WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0
    GROUP BY ct, date HAVING count(DISTINCT close) >= 2) GROUP BY ct
)
SELECT r.ct AS ticker, count(*) AS deliveries,
       count(*) FILTER (WHERE close IS NULL) AS null_close,
       count(*) FILTER (WHERE isnan(close)) AS nan_close,
       count(*) FILTER (WHERE close IS NOT NULL AND NOT isnan(close) AND close <= 0) AS non_positive_close,
       count(*) - any_value(d.n) AS repeated,
       coalesce(any_value(rev.revised_bars), 0) AS revised_bars,
       count(*) FILTER (WHERE CAST(timezone('UTC', fetched_at) AS DATE) - date > 1) AS late,
       count(DISTINCT r.ticker) AS spellings,
       min(date) FILTER (WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0) AS first_date,
       max(date) FILTER (WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0) AS last_date
FROM raw r JOIN d USING (ct) LEFT JOIN rev USING (ct)
GROUP BY r.ct
