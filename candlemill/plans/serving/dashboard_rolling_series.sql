WITH final_runs AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM status_responses
    WINDOW from_here AS (PARTITION BY viewer_id ORDER BY received_at DESC, response_id DESC)
    QUALIFY min(symbol) OVER from_here = max(symbol) OVER from_here
), offers AS (
    SELECT *, strftime(try_cast(body ->> '$.timestamp' AS TIMESTAMP), '%I:%M %p') AS "time",
           try_cast(body ->> '$.metrics.close' AS DOUBLE) AS price
    FROM final_runs
    WHERE http_status BETWEEN 200 AND 299
      AND (body ->> '$.status') IS DISTINCT FROM 'waiting'
      AND json_type(body, '$.metrics.close') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), points AS (
    SELECT * FROM offers
    WHERE "time" IS NOT NULL AND price <> 0
    QUALIFY "time" IS DISTINCT FROM
        lag("time") OVER (PARTITION BY viewer_id ORDER BY received_at, response_id)
), recent AS (
    SELECT * FROM points
    QUALIFY row_number() OVER (PARTITION BY viewer_id ORDER BY received_at DESC, response_id DESC) <= 20
)
SELECT viewer_id,
       (row_number() OVER (PARTITION BY viewer_id ORDER BY received_at, response_id))::INTEGER AS seq,
       symbol, "time", price
FROM recent
