WITH earlier AS (
    SELECT * FROM gold_bars
    WHERE commit_version <= {{cutoff_version}}
    QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY commit_version DESC) = 1
)
SELECT later.symbol, later.window_start,
       CASE WHEN earlier.commit_version IS NULL THEN 'added' ELSE 'changed' END AS change,
       later.commit_version, earlier."close" AS old_close, later."close" AS new_close,
       earlier.total_volume AS old_volume, later.total_volume AS new_volume
FROM {{current_bars}} AS later
LEFT JOIN earlier
  ON earlier.symbol IS NOT DISTINCT FROM later.symbol AND earlier.window_start = later.window_start
WHERE earlier.commit_version IS NULL
   OR (earlier."open", earlier.high, earlier.low, earlier."close", earlier.total_volume)
      IS DISTINCT FROM (later."open", later.high, later.low, later."close", later.total_volume)
