WITH listed AS (
  SELECT list(struct_pack(name, severity, details) ORDER BY rule_no, kpi_date DESC, location_id)
           AS alerts
  FROM {{alerts_all}}
  HAVING count(*) > 0
)
SELECT 'sample-tenant' AS tenant, len(alerts) AS alert_count,
       array_to_string(
         [concat_ws(' | ', upper(a.severity), a.name, a.details) FOR a IN alerts], chr(10)) AS body,
       json_object('tenant', tenant, 'triggeredAt', '2024-06-30T06:00:00Z', 'alerts', alerts)
         ::VARCHAR AS payload
FROM listed
