WITH trades AS (
    SELECT * FROM silver_trades
), both_sides AS (
    SELECT * EXCLUDE (commit_version), false AS is_rebuilt FROM {{current_bars}}
    UNION ALL
    SELECT * EXCLUDE (n_trades), true FROM {{minute_bars}}
)
SELECT * EXCLUDE (is_rebuilt),
       CASE WHEN count(*) OVER same_bar = 2 THEN 'updated'
            WHEN is_rebuilt THEN 'inserted' ELSE 'kept' END AS action
FROM both_sides
WINDOW same_bar AS (PARTITION BY symbol, window_start)
QUALIFY is_rebuilt = max(is_rebuilt) OVER same_bar
