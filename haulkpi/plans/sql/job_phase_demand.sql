WITH weeks AS (
  SELECT job_id, phase_id, date_trunc('week', yard_date)::DATE AS week_start, count(*) AS loads,
         ifnull(sum(t.net_tons), 0) AS net_tons, count(*) - count(t.net_tons) AS unconverted_loads
  FROM {{loads_in_tons}} t LEFT JOIN {{order_rows}} o ON o.order_id = t.order_id AND o.is_current
  WHERE t.is_current AND yard_date IS NOT NULL
  GROUP BY ALL
)
SELECT *, sum(net_tons) OVER (PARTITION BY job_id, phase_id ORDER BY week_start) AS tons_to_date
FROM weeks
