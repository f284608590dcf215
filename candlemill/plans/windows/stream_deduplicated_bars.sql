WITH arrivals AS (
    SELECT * FROM {{valid_trades}} WHERE trade_id IS NOT NULL
), trades AS (
    SELECT DISTINCT symbol, trade_id, "timestamp", price, volume
    FROM {{daily_deliveries}}
    WHERE ("timestamp" + INTERVAL 5 MINUTE <= high_mark) IS NOT TRUE
)
SELECT * FROM {{minute_bars}}
WHERE window_start + INTERVAL 6 MINUTE <= (SELECT max("timestamp") FROM arrivals)
