-- Orders from current positions to the weights in the weights files, at last closes up to 2025-12-31.
WITH holdings AS (SELECT portfolio_id, ticker, shares, value FROM ({{holdings_valuation_per_ticker}})),
last_close AS (SELECT ticker, close AS price FROM ({{last_close_per_ticker}})),
books AS (
  SELECT portfolio_id, sum(value) AS total FROM holdings
  WHERE portfolio_id IN (SELECT portfolio_id FROM model_weights)
    AND portfolio_id NOT IN (SELECT portfolio_id FROM ({{target_weight_violations}}))
  GROUP BY portfolio_id
),
lines AS (
  SELECT portfolio_id, upper(regexp_replace(ticker, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g')) AS ticker,
         CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight
  FROM model_weights
),
wanted AS (
  SELECT portfolio_id, ticker, 0.0 AS held_shares, false AS held, coalesce(weight, 0) AS weight FROM lines WHERE ticker <> ''
  UNION ALL SELECT portfolio_id, ticker, shares, true, 0 FROM holdings
),
tickers AS (
  SELECT portfolio_id, ticker, CASE WHEN bool_or(held) THEN max(held_shares) FILTER (WHERE held) ELSE 0 END AS shares, sum(weight) AS target_weight
  FROM wanted GROUP BY portfolio_id, ticker
)
SELECT portfolio_id, ticker, shares, price, target_weight, (target_weight * total - shares * price) / price AS order_shares,
       target_weight * total - shares * price AS order_value
FROM tickers JOIN books USING (portfolio_id) LEFT JOIN last_close USING (ticker)
