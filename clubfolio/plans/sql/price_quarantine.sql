-- Deliveries whose close cannot be used, unchanged, with the reason.
SELECT ticker, date, open, high, low, close, volume, fetched_at,
       CASE WHEN close IS NULL THEN 'null_close' WHEN isnan(close) THEN 'nan_close' ELSE 'non_positive_close' END AS reason
FROM price_bars WHERE close IS NULL OR isnan(close) OR close <= 0
