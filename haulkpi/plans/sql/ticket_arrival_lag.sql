WITH lags AS (
  SELECT location_id, timezone('UTC', pulled_at)::DATE - yard_date AS lag_days
  FROM {{loads}}
  WHERE yard_date IS NOT NULL
)
SELECT DISTINCT location_id, lag_days,
       count(*) OVER (PARTITION BY location_id, lag_days) AS ticket_rows,
       cume_dist() OVER (PARTITION BY location_id ORDER BY lag_days) AS share_landed
FROM lags
