WITH figures(mart, kpi_date, group_id, measure, value) AS (
  SELECT 'gold_plant_ops_daily', * FROM {{gold_plant_ops_daily}}
  UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (service_date, location_id))))
  UNION ALL
  SELECT 'gold_dispatch_daily', * FROM {{gold_dispatch_daily}}
  UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (service_date, location_id))))
  UNION ALL
  SELECT 'gold_billing_ar_daily', as_of_date, NULL, measure, value FROM {{gold_billing_ar_daily}}
  UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (as_of_date))))
  UNION ALL
  SELECT 'gold_hauler_productivity_daily', * FROM {{gold_hauler_productivity_daily}}
  UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (service_date, hauler_id))))
)
SELECT * FROM figures
