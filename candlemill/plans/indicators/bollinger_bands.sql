SELECT symbol, window_start, "close",
       avg("close") OVER recent AS middle,
       avg("close") OVER recent + 2 * stddev_pop("close") OVER recent AS upper_band,
       avg("close") OVER recent - 2 * stddev_pop("close") OVER recent AS lower_band
FROM {{closes}}
WINDOW recent AS (PARTITION BY symbol ORDER BY window_start ROWS 19 PRECEDING)
QUALIFY count(*) OVER recent = 20
