SELECT ticket_id, hauler_date AS service_date, hauler_id, truck_id,
       delivery_minutes AS active_delivery_minutes
FROM {{loads}}
WHERE hauler_date IS NOT NULL
