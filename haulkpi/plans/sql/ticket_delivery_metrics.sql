SELECT ticket_id, delivery_date AS service_date, location_id, truck_id, hauler_id,
       delivery_minutes, on_time_flag
FROM {{loads}}
WHERE delivery_date IS NOT NULL
