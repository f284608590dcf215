WITH recent AS (
    SELECT * FROM gold_bars
    WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC, commit_version DESC) <= 20
)
SELECT symbol,
       (row_number() OVER (PARTITION BY symbol ORDER BY window_start, commit_version))::INTEGER AS seq,
       window_start, strftime(window_start, '%I:%M %p') AS "time", "close" AS price
FROM recent
