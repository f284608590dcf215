WITH bodies AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM status_responses
), polls AS (
    SELECT *,
           (http_status BETWEEN 200 AND 299 AND json_type(body) = 'OBJECT'
               AND (body ->> '$.status') IS DISTINCT FROM 'waiting') IS NOT TRUE AS waiting,
           CASE WHEN json_type(body, '$.metrics.close') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(body ->> '$.metrics.close' AS DOUBLE) END AS "close",
           (body -> '$.ai_analysis.anomaly_detected')::VARCHAR = 'true' AS flagged
    FROM bodies
), states AS (
    SELECT *, last_value(
        CASE WHEN NOT waiting AND "close" <> 0 THEN {price: "close", symbol: symbol, flagged: flagged} END
        IGNORE NULLS
    ) OVER (PARTITION BY viewer_id ORDER BY received_at, response_id) AS shown
    FROM polls
)
SELECT response_id, viewer_id, symbol, waiting, shown.price AS price, shown.symbol AS price_symbol,
       NOT waiting AND shown.flagged IS TRUE AS anomaly_badge
FROM states
