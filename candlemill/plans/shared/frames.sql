-- Every frame with the reason for rejecting it, or else its event.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS frame FROM feed_frames
), unwrapped AS (
    SELECT *, CASE WHEN json_exists(frame, '$.data') THEN frame -> '$.data' ELSE frame END AS event
    FROM parsed
)
SELECT frame_id, connection_id, received_at, payload, event,
       CASE WHEN frame IS NULL THEN 'invalid_json'
            WHEN json_type(frame) <> 'OBJECT' THEN 'not_object'
            WHEN json_type(event) IS DISTINCT FROM 'OBJECT' THEN 'data_not_object' END AS reason
FROM unwrapped
