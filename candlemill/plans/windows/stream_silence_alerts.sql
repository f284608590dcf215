WITH ticks AS (
    SELECT symbol, "timestamp", count(*) AS n,
           lag("timestamp") OVER (PARTITION BY symbol ORDER BY "timestamp") AS previous_at
    FROM silver_trades
    WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY symbol, "timestamp"
), spells AS (
    SELECT *, count(*) FILTER ("timestamp" > previous_at + INTERVAL 5 MINUTE)
                  OVER (PARTITION BY symbol ORDER BY "timestamp") AS spell
    FROM ticks
)
SELECT symbol, min("timestamp") AS first_trade_at, max("timestamp") AS last_trade_at,
       max("timestamp") + INTERVAL 5 MINUTE AS alert_at, sum(n)::BIGINT AS n_trades
FROM spells
GROUP BY symbol, spell
HAVING alert_at + INTERVAL 10 SECOND <= (SELECT max("timestamp") FROM ticks)
