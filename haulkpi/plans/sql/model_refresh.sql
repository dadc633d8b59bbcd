WITH sizes(table_name, row_count, distinct_count) AS (
  SELECT 'silver_tickets', count(*), count(DISTINCT #1) FROM {{silver_tickets}}
  UNION ALL SELECT 'silver_orders', count(*), count(DISTINCT #1) FROM {{silver_orders}}
  UNION ALL SELECT 'silver_dispatch_events', count(*), count(DISTINCT #1)
            FROM {{silver_dispatch_events}}
  UNION ALL SELECT 'silver_customers', count(*), count(DISTINCT #1) FROM {{silver_customers}}
  UNION ALL SELECT 'silver_invoices', count(*), count(DISTINCT #1) FROM {{silver_invoices}}
  UNION ALL SELECT 'silver_hauler_pay', count(*), count(DISTINCT #1) FROM {{silver_hauler_pay}}
  UNION ALL SELECT 'gold_plant_ops_daily', count(*), count(DISTINCT #1)
            FROM {{gold_plant_ops_daily}}
  UNION ALL SELECT 'gold_dispatch_daily', count(*), count(DISTINCT #1) FROM {{gold_dispatch_daily}}
  UNION ALL SELECT 'gold_billing_ar_daily', count(*), count(DISTINCT #1)
            FROM {{gold_billing_ar_daily}}
  UNION ALL SELECT 'gold_hauler_productivity_daily', count(*), count(DISTINCT #1)
            FROM {{gold_hauler_productivity_daily}}
)
SELECT * FROM sizes
