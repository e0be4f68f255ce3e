-- Per fetch day: deliveries, unusable, late, distinct tickers and repeats.
WITH b AS (SELECT *, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date FROM price_bars),
d AS (SELECT fetch_date, count(*) AS n FROM (SELECT DISTINCT fetch_date, ticker, date, open, high, low, close, volume, fetched_at FROM b) GROUP BY 1)
SELECT b.fetch_date, count(*) AS deliveries,
       count(*) FILTER (WHERE close IS NULL OR isnan(close) OR close <= 0) AS unusable,
       count(*) FILTER (WHERE b.fetch_date - date > 1) AS late,
       count(DISTINCT upper(regexp_replace(coalesce(ticker, ''), '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g'))) AS tickers,
       count(*) - any_value(d.n) AS repeats
FROM b JOIN d USING (fetch_date) GROUP BY b.fetch_date
