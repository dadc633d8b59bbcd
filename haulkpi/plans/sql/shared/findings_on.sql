SELECT 1 AS rule_no, * RENAME (service_date AS kpi_date) FROM {{alert_yard_congestion}}
UNION ALL SELECT 2, * FROM {{alert_load_variance}}
UNION ALL SELECT 3, * FROM {{alert_late_deliveries}}
UNION ALL SELECT 4, as_of_date, NULL, name, severity, details FROM {{aging_risk_on $1}}
