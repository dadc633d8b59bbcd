WITH scores(kpi, kpi_date, group_id, value, target) AS (
  SELECT 'time_in_yard', service_date, location_id, avg_time_in_yard_minutes, 45::DOUBLE
  FROM {{gold_plant_ops_daily}}
  UNION ALL
  SELECT 'load_variance', service_date, location_id, avg_load_variance_pct, 3
  FROM {{gold_plant_ops_daily}}
  UNION ALL
  SELECT 'on_time', service_date, location_id, on_time_delivery_rate, 0.92
  FROM {{gold_dispatch_daily}}
  UNION ALL
  SELECT 'ar_90_plus_share', as_of_date, NULL, ar_90_plus / total_open_ar, 0.1
  FROM {{gold_billing_ar_daily}}
  UNION ALL
  SELECT 'pay_variance', service_date, hauler_id, pay_variance_pct, 1.5
  FROM {{gold_hauler_productivity_daily}}
)
SELECT *, if(kpi = 'on_time', value >= target - 1e-9, value <= target + 1e-9) AS met FROM scores
