SELECT entity, window_start, window_end, shard_id,
       row_number() OVER (
         PARTITION BY entity, window_start, window_end, shard_id ORDER BY page_no, record_no)
         AS record_no,
       request_id, record_id, record_json
FROM {{chain_records}}
