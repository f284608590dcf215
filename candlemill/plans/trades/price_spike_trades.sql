SELECT symbol, "timestamp", trade_id, price,
       median(price) OVER same_minute AS median_price,
       count(*) OVER same_minute AS n_trades
FROM {{valid_trades}}
WINDOW same_minute AS (PARTITION BY symbol, date_trunc('minute', "timestamp"))
QUALIFY n_trades >= 5 AND price NOT BETWEEN 0.8 * median_price AND 1.25 * median_price
