WITH planned AS
  {{march_week 'tickets', 'orders', 'dispatch_events', 'customers', 'invoices', 'hauler_pay'}},
grown AS MATERIALIZED {{grown_log}},
rebuilt AS (WITH bronze_events AS (FROM grown) FROM {{gold_plant_ops_daily}})
SELECT service_date, location_id, ifnull(earlier.tickets_count, 0) AS tickets_before,
       rebuilt.tickets_count, rebuilt.avg_time_in_yard_minutes, rebuilt.total_lane_hours
FROM rebuilt LEFT JOIN {{gold_plant_ops_daily}} earlier USING (service_date, location_id)
