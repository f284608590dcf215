WITH bars AS (
    SELECT *, max("close") OVER (
        PARTITION BY symbol ORDER BY window_start
        RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    ) AS base
    FROM {{closes}}
), crashes AS (
    SELECT *, window_start - to_minutes(row_number() OVER (PARTITION BY symbol ORDER BY window_start))
                  AS run
    FROM bars
    WHERE "close" <= 0.97 * base
), episodes AS (
    SELECT symbol, min(window_start) AS started_at, max(window_start) AS ended_at, count(*) AS n_bars,
           arg_min(base, window_start) AS base_close, min("close") AS lowest_close
    FROM crashes
    GROUP BY symbol, run
)
SELECT *, 1 - lowest_close / base_close AS depth, (
    SELECT min(window_start) FROM bars
    WHERE bars.symbol = episodes.symbol AND "close" >= 0.99 * base_close
      AND window_start > ended_at AND window_start <= ended_at + INTERVAL 60 MINUTE
) AS recovered_at
FROM episodes
