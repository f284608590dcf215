WITH trades AS (
    SELECT *, date_trunc('minute', "timestamp") - to_minutes(unnest(range(5))) AS window_start
    FROM {{valid_trades}}
)
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS n_trades,
       max(price) AS high, min(price) AS low, sum(volume) AS total_volume,
       sum(price * volume) / sum(volume) AS vwap
FROM trades
WHERE window_start + INTERVAL 310 SECOND <= (SELECT max("timestamp") FROM trades)
GROUP BY ALL
