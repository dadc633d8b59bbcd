SELECT service_date, location_id, deliveries, on_time_delivery_rate, avg_delivery_minutes
FROM {{gold_dispatch_daily}}
ORDER BY service_date DESC, location_id
LIMIT 1
