WITH minutes AS (
  SELECT dispatch_assigned_ts::DATE AS work_date, truck_id, ticket_id,
         unnest(range(date_trunc('minute', dispatch_assigned_ts), date_trunc('minute', pod_ts),
                      INTERVAL 1 MINUTE)) AS driven
  FROM {{loads}}
  WHERE is_current AND truck_id IS NOT NULL AND delivery_minutes > 0
)
SELECT work_date, truck_id, count(DISTINCT ticket_id) AS trips,
       date_diff('minute', min(driven), max(driven)) + 1 AS span_minutes,
       count(DISTINCT driven) AS busy_minutes, span_minutes - busy_minutes AS idle_minutes,
       count(*) - busy_minutes AS overlap_minutes, busy_minutes / span_minutes AS utilization
FROM minutes
GROUP BY 1, 2
