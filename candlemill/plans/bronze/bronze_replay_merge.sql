SELECT "timestamp", symbol, price, volume, m, trade_id
FROM {{bronze_trades}} ANTI JOIN silver_trades USING (symbol, trade_id)
WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_id ORDER BY appended_at, partition_id, record_offset
) = 1
