-- The enclosing query's `arrivals`, each with the greatest event time of earlier ingestion dates.
SELECT arrivals.*, high_mark
FROM arrivals
JOIN (
    SELECT day, max(newest) OVER (ORDER BY day ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS high_mark
    FROM (SELECT ingested_at::DATE AS day, max("timestamp") AS newest FROM arrivals GROUP BY ALL)
) ON day = ingested_at::DATE
