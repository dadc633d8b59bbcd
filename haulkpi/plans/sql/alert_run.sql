SELECT * FROM alert_events
UNION ALL
SELECT name, severity, details, TIMESTAMPTZ '2024-06-30 06:00:00+00' FROM {{alerts_all}}
