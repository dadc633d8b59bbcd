SELECT snapshot_id, status,
       if(status = 'ok', ifnull(json_array_length(types), 0)::BIGINT, NULL) AS listed_types
FROM {{checked_snapshots}}
