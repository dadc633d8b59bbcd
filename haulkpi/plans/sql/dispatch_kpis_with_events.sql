WITH loads AS (
  SELECT e.*, truck_id, hauler_id, ifnull(location_id, 'Unknown') AS location_id,
         coalesce(e.pod_ts, e.dispatch_assigned_ts, ticket_ts)::DATE AS service_date
  FROM {{dispatch_enriched}} e JOIN {{ticket_rows}} t USING (ticket_id)
  WHERE is_current
), fleet AS (
  SELECT service_date, location_id, count(DISTINCT seen.truck_id) AS active_trucks,
         count(DISTINCT seen.hauler_id) AS active_haulers
  FROM loads JOIN (
    SELECT ticket_id, truck_id, hauler_id FROM loads
    UNION ALL
    SELECT ticket_id, truck_id, hauler_id FROM {{event_rows}} WHERE is_current
  ) seen USING (ticket_id)
  GROUP BY ALL
)
SELECT service_date, location_id, count(*) AS deliveries,
       count(*) FILTER ('event' IN (assigned_source, pod_source)) AS filled_deliveries,
       avg(delivery_minutes) AS avg_delivery_minutes, avg(on_time_flag) AS on_time_delivery_rate,
       active_trucks, active_haulers
FROM loads JOIN fleet USING (service_date, location_id)
GROUP BY ALL
