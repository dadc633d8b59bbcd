WITH stages AS (
  SELECT date_trunc('month', yard_date)::DATE AS service_month, location_id,
         CASE WHEN NOT EXISTS (FROM {{order_rows}} o WHERE o.order_id = t.order_id) THEN 0
              WHEN filled.dispatch_assigned_ts IS NULL THEN 1
              WHEN ticket_ts IS NULL OR net_weight IS NULL THEN 2
              WHEN filled.pod_ts IS NULL THEN 3
              WHEN NOT EXISTS (
                FROM {{pay_rows}} p
                WHERE p.ticket_id = t.ticket_id AND p.is_current AND paid_amount > 0) THEN 4
              ELSE 5 END AS passed
  FROM {{loads}} t JOIN {{dispatch_enriched}} filled USING (ticket_id)
  WHERE is_current
)
SELECT service_month, location_id, count(*) AS tickets, count(*) FILTER (passed >= 1) AS ordered,
       count(*) FILTER (passed >= 2) AS assigned, count(*) FILTER (passed >= 3) AS weighed,
       count(*) FILTER (passed >= 4) AS delivered, count(*) FILTER (passed >= 5) AS paid
FROM stages
GROUP BY ALL
