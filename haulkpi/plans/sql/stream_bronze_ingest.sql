SELECT entity, fetched_at AS pulled_at, window_start, window_end, record_json, record_updated_at,
       record_id
FROM {{served_records}}
