SELECT symbol, window_start, commit_version,
       CASE WHEN NOT isnan("close") THEN "close" ELSE 0 END AS "close",
       CASE WHEN NOT isnan(total_volume) THEN total_volume ELSE 0 END AS total_volume
FROM gold_bars
