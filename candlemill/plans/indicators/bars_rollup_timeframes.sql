WITH bars AS (
    SELECT *, unnest([5, 15, 60, 1440]) AS width_minutes
    FROM {{closes}}
    WHERE len([x FOR x IN ["open", high, low] IF isfinite(x) AND x > 0]) = 3 AND isfinite(total_volume)
)
SELECT width_minutes, time_bucket(to_minutes(width_minutes), bars.window_start) AS window_start, symbol,
       arg_min("open", bars.window_start) AS "open", max(high) AS high, min(low) AS low,
       arg_max("close", bars.window_start) AS "close", sum(total_volume) AS total_volume,
       count(*) AS n_bars
FROM bars
GROUP BY ALL
