-- The current bars with a symbol and a usable volume.
SELECT * FROM {{current_bars}} WHERE symbol IS NOT NULL AND isfinite(total_volume) AND total_volume > 0
