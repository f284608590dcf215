SELECT symbol, date_trunc('minute', "timestamp") AS window_start, count(*) AS n_trades,
       sum(volume) AS total_volume,
       sum(price * volume) AS turnover,
       turnover / total_volume AS vwap,
       coalesce(sum(volume) FILTER (NOT m), 0) AS buy_volume,
       coalesce(sum(volume) FILTER (m), 0) AS sell_volume,
       buy_volume / nullif(buy_volume + sell_volume, 0) AS buy_share
FROM {{valid_trades}}
GROUP BY symbol, window_start
