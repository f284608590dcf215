SELECT symbol,
       CASE WHEN "timestamp" IS NULL THEN 'no_timestamp'
            WHEN regexp_full_match(symbol, '[A-Z0-9]+') IS NOT TRUE THEN 'bad_symbol'
            WHEN (isfinite(price) AND price > 0) IS NOT TRUE THEN 'bad_price'
            WHEN (isfinite(volume) AND volume > 0) IS NOT TRUE THEN 'bad_volume'
            WHEN "timestamp" NOT BETWEEN ingested_at - INTERVAL 24 HOUR
                                     AND ingested_at + INTERVAL 10 SECOND THEN 'bad_time'
            ELSE 'ok' END AS verdict,
       count(*) AS n_trades, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM silver_trades
GROUP BY ALL
