WITH members AS (
    SELECT appended_at, unnest(json_keys(event)) AS field, unnest(json_type(event, '$.*')) AS kind
    FROM {{bronze_events}}
), typed AS (
    SELECT *, CASE WHEN kind = 'VARCHAR' THEN 'string'
                   WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                   ELSE lower(kind) END AS json_type
    FROM members
)
SELECT field, json_type, count(*) AS n_records,
       min(appended_at) AS first_seen, max(appended_at) AS last_seen,
       CASE json_type WHEN 'string' THEN field IN ('e', 's', 'p', 'q')
                      WHEN 'number' THEN field IN ('E', 'T', 't')
                      WHEN 'boolean' THEN field IN ('m', 'M')
                      ELSE false END AS expected
FROM typed
GROUP BY field, json_type
