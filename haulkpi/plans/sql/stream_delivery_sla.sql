SELECT ticket_id, min(event_ts) FILTER (event_type = 'ASSIGNED') AS assigned_ts,
       max(event_ts) FILTER (event_type = 'POD') AS pod_ts,
       date_diff('minute', assigned_ts, pod_ts) AS delivery_minutes,
       CASE WHEN assigned_ts IS NULL THEN 'unassigned' WHEN pod_ts IS NULL THEN 'open'
            WHEN delivery_minutes <= 90 THEN 'on_time' ELSE 'late' END AS status
FROM {{event_rows}}
WHERE ticket_id IS NOT NULL AND event_ts IS NOT NULL AND event_type IN ('ASSIGNED', 'POD')
GROUP BY ticket_id
