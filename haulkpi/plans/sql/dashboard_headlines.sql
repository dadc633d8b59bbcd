WITH figures(panel, kpi_date, location_id, metric, value) AS (
  SELECT 'plant', * FROM {{latest_plant_kpis}}
  UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (service_date, location_id))))
  UNION ALL
  SELECT 'dispatch', * FROM {{latest_dispatch_kpis}}
  UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (service_date, location_id))))
  UNION ALL
  SELECT 'billing', as_of_date, NULL, metric, value FROM {{latest_ar_kpis}}
  UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (as_of_date))))
)
SELECT panel, metric, kpi_date, location_id, value,
       CASE WHEN metric LIKE 'avg%' THEN printf('%.1f', value)
            WHEN metric = 'tickets_per_lane_hour' THEN printf('%.2f', value)
            WHEN metric = 'on_time_delivery_rate' THEN printf('%.1f%%', value * 100)
            WHEN metric IN ('total_open_ar', 'ar_90_plus') THEN printf('$%,.2f', value)
            ELSE printf('%.0f', value) END AS shown
FROM figures
