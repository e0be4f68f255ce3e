-- Portfolios whose weights files do not sum to 1.
SELECT portfolio_id, coalesce(sum(weight) FILTER (WHERE NOT isnan(weight)), 0) AS weight_sum
FROM model_weights GROUP BY portfolio_id HAVING abs(weight_sum - 1) >= 1e-6
