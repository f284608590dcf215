WITH trades AS {{bronze_trades}}
SELECT * EXCLUDE (n_trades)
FROM {{minute_bars}}
WHERE window_start + INTERVAL 70 SECOND <= (SELECT max("timestamp") FROM trades)
