SELECT * FROM silver_trades
WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
  AND isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
