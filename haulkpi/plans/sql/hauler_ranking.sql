WITH pay AS (
  SELECT ticket_id, sum(expected_amount) AS expected, sum(paid_amount) AS paid
  FROM {{pay_rows}}
  WHERE is_current
  GROUP BY ALL
), months AS (
  SELECT date_trunc('month', hauler_date)::DATE AS service_month, hauler_id, count(*) AS loads,
         avg(on_time_flag) AS on_time_rate,
         abs((ifnull(sum(paid), 0) - sum(expected)) / nullif(sum(expected), 0)) * 100
           AS pay_variance_pct
  FROM {{loads}} LEFT JOIN pay USING (ticket_id)
  WHERE is_current AND hauler_id IS NOT NULL AND hauler_date IS NOT NULL
  GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY service_month ORDER BY loads DESC) AS load_rank FROM months
