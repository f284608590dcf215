SELECT * FROM gold_bars
QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY commit_version DESC) = 1
