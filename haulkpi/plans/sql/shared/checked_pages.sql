WITH opened AS (
  SELECT *, TRY_CAST(body AS JSON) AS doc,
         json_extract(doc, '$.' || root_path) AS records,
         json_extract(doc, '$.' || page_info_path) AS info
  FROM api_pages LEFT JOIN entity_feeds USING (entity)
)
SELECT * EXCLUDE (body, doc),
       coalesce(
         CASE WHEN root_path IS NULL THEN 'unknown_entity'
              WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN 'http_error' END,
         {{envelope_fault doc}},
         CASE WHEN 'NULL' IN (ifnull(json_type(records), 'NULL'), ifnull(json_type(info), 'NULL'))
                THEN 'missing_path'
              WHEN json_type(records) <> 'ARRAY' OR json_type(info) <> 'OBJECT' THEN 'wrong_type'
              ELSE 'ok' END) AS status,
       status IN ('http_error', 'api_errors', 'no_data') AS retryable,
       if(status = 'ok', json_array_length(records)::BIGINT, NULL) AS record_count,
       ifnull(json_extract(info, '$.hasNextPage')::VARCHAR = 'true', false) AS has_next_page,
       info ->> 'endCursor' AS end_cursor
FROM opened
