SELECT entity, max(window_end) AS last_synced_at FROM bronze_events GROUP BY ALL
UNION ALL
SELECT * FROM sync_state ANTI JOIN bronze_events USING (entity)
