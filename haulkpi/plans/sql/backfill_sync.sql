WITH planned AS {{march_week 'tickets', 'dispatch_events', 'hauler_pay'}},
stored AS (
  SELECT entity, window_start, window_end, count(*) AS old_rows FROM bronze_events GROUP BY ALL
)
SELECT entity, window_start, window_end, landed, ifnull(old_rows, 0) AS rows_before, rows_landed,
       rows_before + rows_landed AS rows_after,
       ifnull(max(window_end) FILTER (landed) OVER (PARTITION BY entity), last_synced_at)
         AS last_synced_at
FROM {{landing}}
LEFT JOIN stored USING (entity, window_start, window_end)
LEFT JOIN sync_state USING (entity)
