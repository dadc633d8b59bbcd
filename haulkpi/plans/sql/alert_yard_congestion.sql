SELECT service_date, location_id, 'yard_congestion' AS name, 'high' AS severity,
       printf('%s location=%s avg_time_in_yard=%.1fm',
              service_date::VARCHAR, location_id, avg_time_in_yard_minutes) AS details
FROM {{gold_plant_ops_daily}}
WHERE avg_time_in_yard_minutes > 75
ORDER BY service_date DESC, location_id
LIMIT 20
