SELECT "timestamp", symbol, price, volume, m, trade_id
FROM {{bronze_trades}}
WHERE appended_at >= TIMESTAMPTZ '2025-03-09 00:00:00+00'
