-- Pairs of portfolios whose weights have a cosine of at least 0.9, from all pairs.
WITH h AS (SELECT portfolio_id, ticker, coalesce(weight, 0) AS w FROM ({{holdings_valuation_per_ticker}})),
length AS (SELECT portfolio_id, sqrt(sum(w * w)) AS l FROM h GROUP BY portfolio_id)
SELECT a.portfolio_id AS portfolio_a, b.portfolio_id AS portfolio_b, sum(a.w * b.w) / any_value(la.l) / any_value(lb.l) AS cosine,
       count(*) AS shared_tickers
FROM h a JOIN h b ON a.ticker = b.ticker AND a.portfolio_id < b.portfolio_id
JOIN length la ON la.portfolio_id = a.portfolio_id JOIN length lb ON lb.portfolio_id = b.portfolio_id
GROUP BY a.portfolio_id, b.portfolio_id HAVING sum(a.w * b.w) / any_value(la.l) / any_value(lb.l) >= 0.9
