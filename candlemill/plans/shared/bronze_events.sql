-- Every record with its payload as JSON, if that is an object.
WITH texts AS (
    SELECT *, try(decode(payload)) AS text FROM bronze_records
), parsed AS (
    SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS body FROM texts
)
SELECT partition_id, record_offset, appended_at,
       CASE WHEN json_type(body) = 'OBJECT' THEN body END AS event
FROM parsed
