SELECT date_trunc('hour', check_in_ts) AS hour_start, location_id, count(*) AS check_ins,
       avg(yard_minutes) AS avg_time_in_yard_minutes,
       ifnull(avg(yard_minutes) > 75, false) AS congested
FROM (SELECT DISTINCT record_json, check_in_ts, location_id, yard_minutes FROM {{loads}})
WHERE check_in_ts IS NOT NULL
GROUP BY ALL
