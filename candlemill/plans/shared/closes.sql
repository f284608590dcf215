-- The current bars with a symbol and a usable close.
SELECT * FROM {{current_bars}} WHERE symbol IS NOT NULL AND isfinite("close") AND "close" > 0
