WITH ranked AS (
    SELECT *, rank() OVER (ORDER BY "timestamp", trade_id NULLS FIRST, price NULLS FIRST) AS turn
    FROM silver_trades
    WHERE "timestamp" IS NOT NULL
)
SELECT symbol, date_trunc('minute', "timestamp") AS window_start, count(*) AS n_trades,
       first(price ORDER BY turn) AS "open",
       first(price ORDER BY ingested_at, turn) AS arrival_open,
       last(price ORDER BY turn) AS "close",
       last(price ORDER BY ingested_at, turn) AS arrival_close
FROM ranked
GROUP BY ALL
HAVING "open" IS DISTINCT FROM arrival_open OR "close" IS DISTINCT FROM arrival_close
