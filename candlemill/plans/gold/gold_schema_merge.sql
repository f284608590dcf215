WITH trades AS (SELECT * FROM silver_trades)
SELECT * EXCLUDE (commit_version), NULL::BIGINT AS trade_count FROM gold_bars
UNION ALL
SELECT * FROM {{minute_bars}}
