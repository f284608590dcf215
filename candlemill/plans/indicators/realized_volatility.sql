SELECT symbol, window_start, log_return,
       count(log_return) OVER last_hour AS n_returns,
       sqrt(sum(log_return * log_return) OVER last_hour) AS volatility
FROM {{minute_returns}}
WINDOW last_hour AS (PARTITION BY symbol ORDER BY window_start RANGE INTERVAL 59 MINUTE PRECEDING)
