SELECT service_date, location_id, tickets_count, avg_time_in_yard_minutes, tickets_per_lane_hour
FROM {{gold_plant_ops_daily}}
ORDER BY service_date DESC, location_id
LIMIT 1
