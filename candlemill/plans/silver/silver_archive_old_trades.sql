SELECT CASE WHEN ingested_at < TIMESTAMPTZ '2025-03-08' THEN 'archive' ELSE 'silver' END AS store,
       "timestamp"::DATE AS trade_date, symbol, count(*) AS n_trades,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM silver_trades
GROUP BY ALL
