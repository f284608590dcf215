SELECT partition_id, record_offset, symbol AS s, epoch_ms("timestamp") AS "E",
       price AS p, volume AS q, m, trade_id AS t
FROM {{bronze_trades}}
