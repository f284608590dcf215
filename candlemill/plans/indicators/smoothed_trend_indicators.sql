WITH RECURSIVE bars AS MATERIALIZED (
    SELECT symbol, window_start, "close", row_number() OVER history AS n,
           greatest("close" - lag("close") OVER history, 0) AS rise,
           greatest(lag("close") OVER history - "close", 0) AS fall
    FROM {{closes}}
    WINDOW history AS (PARTITION BY symbol ORDER BY window_start)
), smoothed (symbol, window_start, n, ema_fast, ema_slow, gain, loss) AS (
    SELECT symbol, window_start, n, "close", "close", rise, fall FROM bars WHERE n = 1
    UNION ALL
    SELECT bars.symbol, bars.window_start, bars.n,
           2 / 13 * "close" + 11 / 13 * ema_fast,
           2 / 27 * "close" + 25 / 27 * ema_slow,
           CASE WHEN bars.n <= 15 THEN gain + rise / 14 ELSE (13 * gain + rise) / 14 END,
           CASE WHEN bars.n <= 15 THEN loss + fall / 14 ELSE (13 * loss + fall) / 14 END
    FROM smoothed JOIN bars ON bars.symbol = smoothed.symbol AND bars.n = smoothed.n + 1
)
SELECT symbol, window_start, ema_fast, ema_slow,
       CASE WHEN n >= 15 THEN 100 * gain / nullif(gain + loss, 0) END AS rsi
FROM smoothed
