SELECT ticket_id, yard_date AS service_date, location_id, lane_id,
       yard_minutes AS time_in_yard_minutes, ticket_minutes AS time_to_ticket_minutes,
       variance AS load_variance_pct
FROM {{loads}}
WHERE yard_date IS NOT NULL
