WITH listed AS (
  SELECT * EXCLUDE (records), unnest(range(1, record_count + 1)) AS record_no,
         unnest(json_extract(records, '$[*]')) AS j
  FROM {{checked_pages}}
  WHERE status = 'ok'
)
SELECT *, j ->> '$.id' AS record_id, ifnull(j::VARCHAR, 'null') AS record_json,
       json_extract_string(j, '$.' || updated_at_field) AS updated,
       {{as_timestamp updated}} AS record_updated_at
FROM listed
