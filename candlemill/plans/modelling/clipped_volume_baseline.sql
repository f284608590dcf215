WITH RECURSIVE passes (symbol, n_bars, removals, size_before, remaining) AS (
    SELECT symbol, count(*), -1, count(*) + 1, list(total_volume) FROM {{volumes}} GROUP BY symbol
    UNION ALL
    SELECT symbol, n_bars, removals + 1, len(remaining),
           [x FOR x IN remaining IF deviation = 0 OR abs(x - mean) <= 3 * deviation]
    FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_pop(remaining) AS deviation FROM passes)
    WHERE len(remaining) < size_before
)
SELECT symbol, n_bars, len(remaining) AS n_normal, removals AS rounds,
       list_avg(remaining) AS mean_volume, list_max(remaining) AS max_volume
FROM passes
WHERE len(remaining) = size_before
