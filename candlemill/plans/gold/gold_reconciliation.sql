WITH bars AS (FROM gold_bars), trades AS (FROM silver_trades)
FROM {{reconciliation}}
