SELECT yard_date AS service_date, location_id,
       count(*) AS all_rows, count(*) FILTER (is_current) AS current_rows,
       avg(yard_minutes) AS all_yard_minutes,
       avg(yard_minutes) FILTER (is_current) AS current_yard_minutes,
       avg(variance) AS all_variance_pct, avg(variance) FILTER (is_current) AS current_variance_pct
FROM {{loads}}
WHERE yard_date IS NOT NULL
GROUP BY ALL
