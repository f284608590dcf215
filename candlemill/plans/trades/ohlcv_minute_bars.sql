WITH trades AS (SELECT * FROM silver_trades)
SELECT * EXCLUDE (n_trades) FROM {{minute_bars}}
