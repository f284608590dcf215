WITH batches AS (
    SELECT ingested_at,
           max(max("timestamp")) OVER (
               ORDER BY ingested_at ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW
           ) AS high_mark
    FROM silver_trades
    GROUP BY ingested_at
), trials AS (
    SELECT symbol, high_mark, date_trunc('minute', "timestamp") + INTERVAL 1 MINUTE AS bar_end,
           unnest([0, 10, 60, 300, 3600]) AS delay_seconds
    FROM silver_trades JOIN batches USING (ingested_at)
    WHERE "timestamp" IS NOT NULL
)
SELECT symbol, delay_seconds, count(*) AS n_trades,
       count(*) FILTER (bar_end <= high_mark - to_seconds(delay_seconds)) AS n_lost,
       count(DISTINCT bar_end) FILTER (bar_end <= high_mark - to_seconds(delay_seconds))
           AS n_bars_affected
FROM trials
GROUP BY symbol, delay_seconds
