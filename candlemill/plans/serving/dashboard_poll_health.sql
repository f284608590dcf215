WITH bodies AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM status_responses
), fields AS (
    SELECT *, try_cast(body ->> '$.timestamp' AS TIMESTAMP) AS bar_time,
           CASE WHEN json_type(body, '$.metrics.close') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(body ->> '$.metrics.close' AS DOUBLE) END AS price
    FROM bodies
), polls AS (
    SELECT *, (epoch_us(received_at) - epoch_us(bar_time + INTERVAL 1 MINUTE)) / 1e6 AS age,
           CASE WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN 'failed'
                WHEN (body ->> '$.status') = 'waiting' THEN 'waiting'
                WHEN bar_time IS NOT NULL AND price <> 0 THEN 'shown'
                ELSE 'unusable' END AS outcome
    FROM fields
)
SELECT symbol, date_trunc('hour', received_at) AS hour_start,
       count(*) AS n_polls,
       count(*) FILTER (outcome = 'failed') AS n_failed,
       count(*) FILTER (outcome = 'waiting') AS n_waiting,
       count(*) FILTER (outcome = 'unusable') AS n_unusable,
       count(*) FILTER (outcome = 'shown') AS n_shown,
       avg(age) FILTER (outcome = 'shown') AS mean_age_seconds,
       max(age) FILTER (outcome = 'shown') AS max_age_seconds
FROM polls
GROUP BY symbol, hour_start
