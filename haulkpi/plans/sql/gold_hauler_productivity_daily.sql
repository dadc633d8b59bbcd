WITH work AS (
  SELECT service_date, hauler_id,
         count(DISTINCT ticket_id) AS loads_completed,
         count(DISTINCT truck_id) AS trucks_used,
         sum(active_delivery_minutes)::BIGINT AS active_delivery_minutes
  FROM {{hauler_activity}}
  GROUP BY ALL
)
SELECT *,
       abs((ifnull(paid_pay, 0) - expected_pay) / nullif(expected_pay, 0)) * 100 AS pay_variance_pct
FROM work LEFT JOIN {{hauler_pay_daily}} USING (service_date, hauler_id)
