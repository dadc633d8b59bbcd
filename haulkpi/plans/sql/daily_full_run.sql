WITH planned AS {{sync_windows}}, grown AS MATERIALIZED {{grown_log}}
SELECT 'sync' AS stage, entity AS item, rows_landed AS row_count FROM {{incremental_sync}}
UNION ALL (
  WITH bronze_events AS (FROM grown), sizes AS {{model_refresh}}
  SELECT 'model', table_name, row_count FROM sizes
  UNION ALL
  SELECT 'report', table_name, row_count FROM sizes WHERE table_name LIKE 'gold%'
  UNION ALL
  SELECT 'alerts', name, count(details)
  FROM unnest(['yard_congestion', 'load_variance', 'late_deliveries', 'ar_aging_risk']) rules(name)
  LEFT JOIN {{findings_on DATE '2024-07-10'}} USING (name)
  GROUP BY name
)
