WITH arrivals AS (
    SELECT * FROM silver_trades
), trades AS (
    SELECT * FROM {{daily_deliveries}}
    WHERE (date_trunc('minute', "timestamp") + INTERVAL 61 MINUTE <= high_mark) IS NOT TRUE
)
SELECT *, (
    SELECT max(ingested_at) FROM trades
    WHERE trades.symbol IS NOT DISTINCT FROM bars.symbol
      AND date_trunc('minute', "timestamp") = bars.window_start
) AS last_ingested_at
FROM {{minute_bars}} AS bars
