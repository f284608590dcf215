WITH records AS (
    SELECT *, appended_at < TIMESTAMPTZ '2025-03-09 00:00:00+00' AS in_first_run FROM {{bronze_trades}}
), trades AS (
    SELECT * FROM records
    WHERE in_first_run OR (
        date_trunc('minute', "timestamp") + INTERVAL 70 SECOND
            <= (SELECT max("timestamp") FROM records WHERE in_first_run)
    ) IS NOT TRUE
)
SELECT * EXCLUDE (n_trades)
FROM {{minute_bars}}
WHERE window_start + INTERVAL 70 SECOND <= (SELECT max("timestamp") FROM records)
