WITH trades AS (
    SELECT DISTINCT symbol, "timestamp"::DATE AS trade_date, "timestamp", trade_id, price, volume,
           price * volume AS turnover
    FROM {{valid_trades}}
)
SELECT symbol, trade_date,
       (row_number() OVER (
           same_day ORDER BY turnover DESC, "timestamp", trade_id NULLS FIRST, price, volume
       ))::INTEGER AS place,
       "timestamp", trade_id, price, volume, turnover,
       turnover / sum(turnover) OVER same_day AS day_share
FROM trades
WINDOW same_day AS (PARTITION BY symbol, trade_date)
QUALIFY place <= 10
