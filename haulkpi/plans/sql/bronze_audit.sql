SELECT entity, root_path IS NOT NULL AS configured, count(record_json) AS row_count,
       count(DISTINCT record_json) AS distinct_records,
       count(record_json) - count(record_updated_at) AS undated_rows,
       min(window_start) AS first_window_start, max(window_end) AS last_window_end,
       min(record_updated_at) AS first_updated_at, max(record_updated_at) AS last_updated_at,
       max(pulled_at) AS last_pulled_at
FROM bronze_events FULL JOIN entity_feeds USING (entity)
GROUP BY ALL
