WITH reported AS (
  SELECT ticket_id, min(event_ts) FILTER (event_type = 'ASSIGNED') AS assigned,
         max(event_ts) FILTER (event_type = 'POD') AS delivered
  FROM {{event_rows}}
  WHERE is_current
  GROUP BY ALL
), filled AS (
  SELECT ticket_id, ifnull(t.dispatch_assigned_ts, assigned) AS dispatch_assigned_ts,
         ifnull(t.pod_ts, delivered) AS pod_ts,
         if(t.dispatch_assigned_ts IS NULL, if(assigned IS NULL, 'none', 'event'), 'ticket')
           AS assigned_source,
         if(t.pod_ts IS NULL, if(delivered IS NULL, 'none', 'event'), 'ticket') AS pod_source
  FROM {{ticket_rows}} t LEFT JOIN reported USING (ticket_id)
  WHERE is_current
)
SELECT *, date_diff('minute', dispatch_assigned_ts, pod_ts) AS delivery_minutes,
       ifnull(delivery_minutes <= 90, false)::INT AS on_time_flag
FROM filled
