-- The raw rows of one entity, with the record as JSON.
SELECT pulled_at, record_json, TRY_CAST(record_json AS JSON) AS j
FROM bronze_events
WHERE entity = $1
