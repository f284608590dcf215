WITH bars AS (
    SELECT symbol, window_start, min(commit_version) AS commit_version,
           date_diff(
               'minute', lag(window_start) OVER (PARTITION BY symbol ORDER BY window_start), window_start
           ) - 1 AS gap
    FROM gold_bars
    WHERE symbol IS NOT NULL
    GROUP BY symbol, window_start
), delayed AS (
    SELECT *, (epoch_us(committed_at) - epoch_us(window_start + INTERVAL 1 MINUTE)) / 1e6 AS delay
    FROM bars LEFT JOIN gold_commits USING (commit_version)
)
SELECT symbol, count(*) AS n_minutes,
       coalesce(sum(gap), 0)::BIGINT AS missing_minutes,
       coalesce(max(gap), 0) AS longest_gap,
       date_diff('minute', max(window_start), (SELECT max(window_start) FROM gold_bars))
           AS minutes_behind,
       avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM delayed
GROUP BY symbol
