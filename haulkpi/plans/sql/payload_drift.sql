WITH seen AS (
  SELECT DISTINCT date_trunc('month', timezone('UTC', pulled_at))::DATE AS month, entity,
         unnest(list_append(json_keys(TRY_CAST(record_json AS JSON)), NULL)) AS field_name
  FROM bronze_events
), months AS (
  SELECT month AS pull_month, lag(month) OVER (ORDER BY month) AS baseline_month
  FROM (SELECT DISTINCT month FROM seen)
)
SELECT pull_month, baseline_month, entity, field_name,
       if(field_name IS NULL, 'Type removed: ' || entity,
          'Field removed: ' || entity || '.' || field_name) AS issue
FROM months JOIN seen earlier ON earlier.month = baseline_month
WHERE NOT EXISTS (
  FROM seen later
  WHERE later.month = pull_month AND later.entity = earlier.entity
    AND later.field_name IS NOT DISTINCT FROM earlier.field_name)
