SELECT *, count(*) OVER (PARTITION BY symbol, trade_id) AS copies
FROM silver_trades
WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_id ORDER BY ingested_at, "timestamp", price, volume, m
) = 1
UNION ALL
SELECT *, 1 FROM silver_trades WHERE symbol IS NULL OR trade_id IS NULL
