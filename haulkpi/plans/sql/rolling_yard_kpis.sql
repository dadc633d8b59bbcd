WITH dated AS (FROM {{loads}} WHERE yard_date IS NOT NULL)
SELECT service_date, d.location_id,
       count(DISTINCT ticket_id) FILTER (service_date - yard_date < 7) AS tickets_7d,
       count(DISTINCT truck_id) FILTER (service_date - yard_date < 7) AS trucks_7d,
       avg(yard_minutes) FILTER (service_date - yard_date < 7) AS avg_yard_minutes_7d,
       avg(yard_minutes) FILTER (service_date - yard_date >= 7) AS prior_avg_yard_minutes_7d
FROM (SELECT DISTINCT yard_date AS service_date, location_id FROM dated) d
JOIN dated t ON t.location_id = d.location_id AND service_date - yard_date BETWEEN 0 AND 13
GROUP BY 1, 2
