-- Every record as a typed trade.
SELECT CASE WHEN json_type(event, '$.E') IN ('BIGINT', 'UBIGINT')
            THEN epoch_ms((event ->> '$.E')::BIGINT)::TIMESTAMPTZ END AS "timestamp",
       CASE WHEN json_type(event, '$.s') = 'VARCHAR' THEN event ->> '$.s' END AS symbol,
       try_cast(event ->> '$.p' AS DOUBLE) AS price,
       try_cast(event ->> '$.q' AS DOUBLE) AS volume,
       CASE WHEN json_type(event, '$.m') = 'BOOLEAN' THEN (event ->> '$.m')::BOOLEAN END AS m,
       CASE WHEN json_type(event, '$.t') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(event ->> '$.t' AS BIGINT) END AS trade_id,
       partition_id, record_offset, appended_at
FROM {{bronze_events}}
