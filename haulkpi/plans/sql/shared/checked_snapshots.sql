SELECT snapshot_id, baseline_id, json_extract(doc, '$.data.__schema.types') AS types,
       ifnull({{envelope_fault doc}},
              if(json_type(doc, '$.data.__schema') = 'OBJECT', 'ok', 'no_schema')) AS status
FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM schema_snapshots)
