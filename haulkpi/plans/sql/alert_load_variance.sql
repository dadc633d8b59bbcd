SELECT service_date, location_id, 'load_variance' AS name, 'medium' AS severity,
       printf('%s location=%s avg_load_variance_pct=%.2f',
              service_date::VARCHAR, location_id, avg_load_variance_pct) AS details
FROM {{gold_plant_ops_daily}}
WHERE avg_load_variance_pct > 5
ORDER BY service_date DESC, location_id
LIMIT 20
