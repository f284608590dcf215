SELECT symbol, "timestamp",
       (sum(count(*)) OVER today)::BIGINT AS n_trades,
       sum(sum(volume)) OVER today AS cumulative_volume,
       sum(sum(price * volume)) OVER today / sum(sum(volume)) OVER today AS vwap
FROM {{valid_trades}}
GROUP BY symbol, "timestamp"
WINDOW today AS (PARTITION BY symbol, "timestamp"::DATE ORDER BY "timestamp")
