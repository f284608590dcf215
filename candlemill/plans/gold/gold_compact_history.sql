WITH bars AS (
    SELECT *, greatest(commit_version, {{cutoff_version}}) AS folded_version FROM gold_bars
)
SELECT window_start, symbol, "open", high, low, "close", total_volume, folded_version AS commit_version
FROM bars
QUALIFY row_number() OVER (
    PARTITION BY symbol, window_start, folded_version ORDER BY bars.commit_version DESC
) = 1
