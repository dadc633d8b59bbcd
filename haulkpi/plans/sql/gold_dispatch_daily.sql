SELECT service_date, location_id,
       count(DISTINCT ticket_id) AS deliveries,
       sum(delivery_minutes) / count(delivery_minutes) AS avg_delivery_minutes,
       avg(on_time_flag) AS on_time_delivery_rate,
       count(DISTINCT truck_id) AS active_trucks,
       count(DISTINCT hauler_id) AS active_haulers
FROM {{ticket_delivery_metrics}}
GROUP BY ALL
