SELECT symbol,
       lag(trade_id) OVER ids + 1 AS first_missing,
       trade_id - 1 AS last_missing,
       trade_id - lag(trade_id) OVER ids - 1 AS n_missing,
       lag(max("timestamp")) OVER ids AS before_at,
       min("timestamp") AS after_at
FROM silver_trades
WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
GROUP BY symbol, trade_id
WINDOW ids AS (PARTITION BY symbol ORDER BY trade_id)
QUALIFY n_missing > 0
