SELECT date_trunc('hour', "timestamp") AS window_start, symbol,
       first(price ORDER BY "timestamp", trade_id NULLS FIRST, price NULLS FIRST) AS "open",
       max(price) AS high,
       min(price) AS low,
       last(price ORDER BY "timestamp", trade_id NULLS FIRST, price NULLS FIRST) AS "close",
       sum(volume) AS total_volume
FROM {{bronze_trades}}
WHERE "timestamp" IS NOT NULL
GROUP BY ALL
