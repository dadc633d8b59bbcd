WITH entries AS (
  SELECT snapshot_id, unnest(range(1, json_array_length(types)::BIGINT + 1)) AS place,
         unnest(json_extract(types, '$[*]')) AS entry
  FROM {{checked_snapshots}}
  WHERE status = 'ok'
), named AS (
  SELECT snapshot_id, entry ->> '$.name' AS type_name, min(place) AS type_position,
         arg_max(json_extract(entry, '$.fields[*].name'), place) AS names
  FROM entries
  WHERE json_type(entry, '$.name') = 'VARCHAR' AND type_name <> ''
    AND json_type(entry, '$.fields') = 'ARRAY'
  GROUP BY ALL
), listed AS (
  SELECT *, list_distinct(
              [nullif(n ->> '$', '') FOR n IN names IF json_type(n) = 'VARCHAR']) AS fields
  FROM named
)
SELECT snapshot_id, type_name, unnest(if(len(fields) > 0, fields, [NULL])) AS field_name,
       type_position
FROM listed
