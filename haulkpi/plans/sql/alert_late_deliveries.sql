SELECT service_date, location_id, 'late_deliveries' AS name, 'high' AS severity,
       printf('%s location=%s avg_delivery_minutes=%.1f',
              service_date::VARCHAR, location_id, avg_delivery_minutes) AS details
FROM {{gold_dispatch_daily}}
WHERE avg_delivery_minutes > 30
ORDER BY service_date DESC, location_id
LIMIT 20
