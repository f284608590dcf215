SELECT frame_id, payload, reason FROM {{frames}} WHERE reason IS NOT NULL
