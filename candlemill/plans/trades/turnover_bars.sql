WITH placed AS (
    SELECT *, row_number() OVER turns AS turn,
           coalesce(sum(floor(price * volume)::HUGEINT) OVER (
               turns ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW
           ), 0) AS value_before
    FROM {{valid_trades}}
    WINDOW turns AS (PARTITION BY symbol ORDER BY "timestamp", trade_id NULLS FIRST, price, volume)
)
SELECT symbol, (value_before // 10000)::BIGINT AS bar_no,
       min("timestamp") AS first_at, max("timestamp") AS last_at,
       arg_min(price, turn) AS "open", max(price) AS high, min(price) AS low,
       arg_max(price, turn) AS "close", sum(volume) AS total_volume, count(*) AS n_trades
FROM placed
GROUP BY ALL
