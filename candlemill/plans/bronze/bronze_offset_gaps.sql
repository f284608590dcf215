SELECT partition_id,
       lag(record_offset) OVER offsets + 1 AS first_missing,
       record_offset - 1 AS last_missing,
       record_offset - lag(record_offset) OVER offsets - 1 AS n_missing,
       lag(appended_at) OVER offsets AS before_at,
       appended_at AS after_at
FROM bronze_records
WINDOW offsets AS (PARTITION BY partition_id ORDER BY record_offset)
QUALIFY n_missing > 0
