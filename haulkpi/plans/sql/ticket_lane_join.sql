SELECT ticket_id, service_date, location_id, lane_id, active_hours, lane_tickets
FROM {{ticket_yard_metrics}} LEFT JOIN {{lane_hours}} USING (service_date, location_id, lane_id)
