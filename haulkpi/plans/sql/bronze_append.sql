SELECT entity, TIMESTAMPTZ '2024-07-10 06:00:00+00' AS pulled_at, window_start, window_end,
       record_json, record_updated_at, record_id
FROM {{chain_records}}
