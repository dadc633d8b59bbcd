WITH readable AS (FROM {{checked_snapshots}} WHERE status = 'ok'), known AS {{schema_catalog}},
expected AS (
  SELECT readable.snapshot_id, baseline_id, type_name, field_name, type_position
  FROM readable JOIN known ON known.snapshot_id = baseline_id
), issues AS (
  SELECT DISTINCT snapshot_id, baseline_id, type_name, NULL AS field_name, 0 AS type_position,
         'Type removed: ' || type_name AS issue
  FROM expected ANTI JOIN known USING (snapshot_id, type_name)
  UNION ALL
  SELECT *, 'Field removed: ' || type_name || '.' || field_name
  FROM expected ANTI JOIN known USING (snapshot_id, type_name, field_name)
  WHERE field_name IS NOT NULL
)
SELECT snapshot_id, baseline_id,
       row_number() OVER (PARTITION BY snapshot_id ORDER BY type_position, type_name, field_name)
         AS issue_no,
       type_name, field_name, issue
FROM issues
