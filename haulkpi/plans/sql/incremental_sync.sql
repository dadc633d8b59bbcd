WITH planned AS {{sync_windows}}
SELECT entity, count(landed) AS windows_planned, count(*) FILTER (landed) AS windows_landed,
       ifnull(sum(l.rows_landed), 0)::BIGINT AS rows_landed,
       (ifnull(sum(l.rows_landed), 0) + ifnull(max(old_rows), 0))::BIGINT AS bronze_rows,
       ifnull(max(window_end) FILTER (landed), max(last_synced_at)) AS last_synced_at
FROM entity_feeds
LEFT JOIN {{landing}} l USING (entity)
LEFT JOIN (SELECT entity, count(*) AS old_rows FROM bronze_events GROUP BY ALL) USING (entity)
LEFT JOIN sync_state USING (entity)
GROUP BY entity
