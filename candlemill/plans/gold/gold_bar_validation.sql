WITH bars AS (
    SELECT *,
           [x FOR x IN ["open", high, low, "close"] IF isfinite(x)] AS finite_prices,
           [x FOR x IN ["open", high, low, "close", total_volume] IF isfinite(x)] AS finite_values,
           min(commit_version) OVER (PARTITION BY symbol, window_start) AS first_version
    FROM gold_bars
), checked AS (
    SELECT symbol, window_start, commit_version, unnest([
        CASE WHEN symbol IS NULL THEN 'no_symbol' END,
        CASE WHEN len(finite_values) < 5 THEN 'missing_value' END,
        CASE WHEN list_min(finite_values) <= 0 THEN 'not_positive' END,
        CASE WHEN len(finite_prices) = 4
              AND ("open" NOT BETWEEN low AND high OR "close" NOT BETWEEN low AND high)
             THEN 'out_of_range' END,
        CASE WHEN commit_version > first_version THEN 'repeated_bar' END
    ]) AS rule
    FROM bars
)
SELECT * FROM checked WHERE rule IS NOT NULL
