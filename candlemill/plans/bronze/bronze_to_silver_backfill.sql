SELECT "timestamp", symbol, price, volume, m, trade_id FROM {{bronze_trades}}
