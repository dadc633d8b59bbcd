WITH planned AS {{sync_windows}}
SELECT entity, window_start, window_end, count(*) AS row_count,
       ifnull(synced.last_synced_at, untouched.last_synced_at) AS last_synced_at
FROM {{grown_log}}
LEFT JOIN {{incremental_sync}} synced USING (entity)
LEFT JOIN sync_state untouched USING (entity)
GROUP BY ALL
