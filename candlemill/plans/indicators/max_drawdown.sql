WITH bars AS (
    SELECT *, max("close") OVER (PARTITION BY symbol ORDER BY window_start) AS peak FROM {{closes}}
), troughs AS (
    SELECT symbol, peak AS peak_close, window_start AS trough_at, "close" AS trough_close
    FROM bars
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY "close" / peak, window_start) = 1
)
SELECT symbol, min(window_start) FILTER ("close" = peak_close) AS peak_at, peak_close,
       trough_at, trough_close, 1 - trough_close / peak_close AS drawdown,
       min(window_start) FILTER (
           trough_close < peak_close AND window_start > trough_at AND "close" >= peak_close
       ) AS recovered_at
FROM troughs JOIN bars USING (symbol)
GROUP BY symbol, peak_close, trough_at, trough_close
