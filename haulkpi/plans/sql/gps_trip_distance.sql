-- Positions as unit vectors; the chord between two of them gives their distance on the sphere.
WITH vectors AS (
  SELECT *, [cos(radians(latitude)) * cos(radians(longitude)),
             cos(radians(latitude)) * sin(radians(longitude)), sin(radians(latitude))] AS here
  FROM {{points}}
  WHERE ticket_id IS NOT NULL AND event_ts IS NOT NULL
), legs AS (
  SELECT ticket_id, event_ts, row_number() OVER trip AS point_no,
         2 * 6371 * asin(list_distance(here, lag(here) OVER trip) / 2) AS from_previous,
         2 * 6371 * asin(list_distance(here, first_value(here) OVER trip) / 2) AS from_first
  FROM vectors
  WINDOW trip AS (PARTITION BY ticket_id ORDER BY event_ts, dispatch_event_id)
)
SELECT ticket_id, count(*) AS points, sum(from_previous) AS path_km,
       arg_max(from_first, point_no) AS direct_km,
       date_diff('minute', min(event_ts), max(event_ts)) AS trip_minutes
FROM legs
GROUP BY ticket_id
HAVING points >= 2
