-- The raw log after a sync of the relation "planned".
SELECT entity, pulled_at, window_start, window_end, record_json, false AS is_new FROM bronze_events
UNION ALL
SELECT entity, window_end, window_start, window_end, record_json, true
FROM {{chain_records}} JOIN {{landing}} USING (entity, window_start, window_end)
WHERE landed
