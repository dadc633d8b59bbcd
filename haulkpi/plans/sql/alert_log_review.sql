SELECT alert_name, regexp_replace(details, ' [^ ]*$', '') AS subject,
       CASE alert_name WHEN 'yard_congestion' THEN 'plant_ops' WHEN 'load_variance' THEN 'plant_ops'
                       WHEN 'late_deliveries' THEN 'dispatch' WHEN 'ar_aging_risk' THEN 'finance'
       END AS owner,
       count(*) AS times_logged,
       min(triggered_at) AS first_logged, max(triggered_at) AS last_logged,
       last(details ORDER BY triggered_at, details) AS latest_details
FROM alert_events
GROUP BY ALL
