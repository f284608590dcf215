WITH bars AS (
    SELECT *, lead(window_start) OVER (PARTITION BY symbol ORDER BY window_start) AS next_start
    FROM {{closes}}
)
SELECT window_start, symbol, "open", high, low, "close", total_volume, false AS is_filled FROM bars
UNION ALL
SELECT unnest(range(window_start + INTERVAL 1 MINUTE, next_start, INTERVAL 1 MINUTE)), symbol,
       "close", "close", "close", "close", 0, true
FROM bars
WHERE next_start <= window_start + INTERVAL 61 MINUTE
