WITH days AS (
  SELECT *, ifnull(avg_time_in_yard_minutes > 75, false) AS breach FROM {{yard_time_trend}}
), breaches AS (
  SELECT *, (
           SELECT min(service_date) FROM days later
           WHERE later.location_id = d.location_id AND later.service_date > d.service_date
             AND NOT later.breach) AS next_calm_day
  FROM days d
  WHERE breach
)
SELECT location_id, min(service_date) AS first_date, max(service_date) AS last_date,
       count(*) AS breach_days, max(avg_time_in_yard_minutes) AS worst_minutes,
       next_calm_day IS NULL AS ongoing
FROM breaches
GROUP BY location_id, next_calm_day
