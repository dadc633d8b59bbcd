WITH starts AS (
  SELECT entity, TIMESTAMPTZ '2024-07-10 06:00:00+00' AS run_end,
         ifnull(last_synced_at, run_end - INTERVAL 24 HOUR) AS run_start,
         unnest(range(run_start, run_end, INTERVAL 24 HOUR)) AS window_start
  FROM entity_feeds LEFT JOIN sync_state USING (entity)
)
SELECT entity, window_start, least(window_start + INTERVAL 24 HOUR, run_end) AS window_end
FROM starts
