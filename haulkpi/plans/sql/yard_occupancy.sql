WITH visits AS (FROM {{loads}} WHERE is_current AND loaded_ts > check_in_ts),
arrivals AS (
  SELECT v.ticket_id, v.location_id, v.check_in_ts, count(*) AS crowd
  FROM visits v
  JOIN visits other
    ON other.location_id = v.location_id
   AND other.check_in_ts <= v.check_in_ts AND v.check_in_ts < other.loaded_ts
  GROUP BY ALL
)
SELECT check_in_ts::DATE AS visit_date, location_id, count(*) AS visits, max(crowd) AS peak_trucks,
       first(check_in_ts ORDER BY crowd DESC, check_in_ts) AS peak_at,
       avg(crowd) AS avg_trucks_on_arrival
FROM arrivals
GROUP BY ALL
