WITH hours AS (
  SELECT service_date, location_id, sum(active_hours)::BIGINT AS active_lane_hours
  FROM {{lane_hours}}
  WHERE lane_id IS NOT NULL
  GROUP BY ALL
)
SELECT service_date, location_id, tickets_count, active_lane_hours,
       tickets_count / active_lane_hours AS tickets_per_lane_hour
FROM {{gold_plant_ops_daily}} LEFT JOIN hours USING (service_date, location_id)
