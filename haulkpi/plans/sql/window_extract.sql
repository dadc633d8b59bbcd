WITH windows AS (
  SELECT window_start,
         least(window_start + INTERVAL 24 HOUR, TIMESTAMPTZ '2024-07-10 06:00:00+00') AS window_end
  FROM range(TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2024-07-10 06:00:00+00',
             INTERVAL 24 HOUR) starts(window_start)
)
SELECT entity, w.*, record_updated_at, TRY_CAST(record_json AS JSON) ->> '$.id' AS record_id
FROM bronze_events JOIN windows w ON record_updated_at BETWEEN w.window_start AND w.window_end
