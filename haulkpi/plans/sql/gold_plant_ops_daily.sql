WITH days AS (
  SELECT yard_date AS service_date, location_id,
         count(DISTINCT ticket_id) AS tickets_count,
         avg(yard_minutes) AS avg_time_in_yard_minutes,
         avg(ticket_minutes) AS avg_time_to_ticket_minutes,
         avg(variance) AS avg_load_variance_pct,
         count(*) FILTER (variance > 5) / count(*) AS high_variance_rate,
         count(DISTINCT lane_id) AS active_lanes
  FROM {{loads}}
  WHERE yard_date IS NOT NULL
  GROUP BY ALL
), hours AS (
  SELECT service_date, location_id, sum(active_hours * lane_tickets)::BIGINT AS total_lane_hours
  FROM {{lane_hours}}
  WHERE lane_id IS NOT NULL
  GROUP BY ALL
)
SELECT *, tickets_count / total_lane_hours AS tickets_per_lane_hour
FROM days LEFT JOIN hours USING (service_date, location_id)
