WITH moves AS (
    SELECT symbol, date_trunc('hour', window_start) AS hour_start,
           arg_min("close", window_start) AS first_close, arg_max("close", window_start) AS last_close,
           last_close / first_close AS ratio
    FROM {{closes}}
    GROUP BY symbol, hour_start
    HAVING count(*) >= 2 AND ratio <> 1
)
SELECT hour_start, CASE WHEN ratio > 1 THEN 'up' ELSE 'down' END AS direction,
       (CASE WHEN ratio > 1 THEN row_number() OVER (PARTITION BY hour_start ORDER BY ratio DESC, symbol)
             ELSE row_number() OVER (PARTITION BY hour_start ORDER BY ratio, symbol) END)::INTEGER
           AS place,
       symbol, first_close, last_close, ratio
FROM moves
QUALIFY place <= 5
