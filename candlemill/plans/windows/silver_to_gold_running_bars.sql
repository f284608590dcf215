WITH trades AS (SELECT * FROM silver_trades)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, symbol,
       "open", high, low, "close", total_volume AS volume
FROM {{minute_bars}}
