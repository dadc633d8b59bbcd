WITH lanes AS (
  SELECT yard_date AS service_date, location_id, lane_id, count(*) AS lane_tickets,
         min(coalesce(check_in_ts, loaded_ts, ticket_ts)) AS opened,
         max(coalesce(ticket_ts, loaded_ts, check_in_ts)) AS closed
  FROM {{loads}}
  WHERE yard_date IS NOT NULL
  GROUP BY ALL
)
SELECT service_date, location_id, lane_id,
       greatest(date_diff('hour', opened, closed), 1) AS active_hours, lane_tickets
FROM lanes
