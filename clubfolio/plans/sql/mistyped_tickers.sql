-- Typed tickers without a price and the priced tickers one slip away, from all pairs.
WITH typed AS (
  SELECT DISTINCT portfolio_id, ticker FROM (
    SELECT portfolio_id, ticker FROM ({{latest_positions}})
    UNION ALL
    SELECT portfolio_id, upper(regexp_replace(ticker, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g'))
    FROM (SELECT portfolio_id, ticker FROM universe_entries UNION ALL SELECT portfolio_id, ticker FROM model_weights)
  ) WHERE ticker <> ''
),
priced AS (SELECT DISTINCT ticker FROM ({{usable_deliveries}}))
SELECT portfolio_id, t.ticker, p.ticker AS suggestion
FROM typed t JOIN priced p ON damerau_levenshtein(t.ticker, p.ticker) = 1
WHERE t.ticker NOT IN (SELECT ticker FROM priced)
