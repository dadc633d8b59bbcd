WITH marked AS (
  SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY truck_id ORDER BY event_ts)
                       + INTERVAL 120 MINUTE AS after_break
  FROM {{event_rows}}
  WHERE truck_id IS NOT NULL AND event_ts IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY truck_id ORDER BY event_ts) AS shift_no
  FROM marked
)
SELECT truck_id, min(event_ts) AS shift_start, max(event_ts) AS shift_end, count(*) AS event_rows,
       count(*) FILTER (event_type = 'POD') AS pod_rows
FROM numbered
GROUP BY truck_id, shift_no
