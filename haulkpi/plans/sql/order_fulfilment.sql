SELECT o.order_id, job_id, o.status, scheduled_date, count(ticket_id) AS loads,
       count(pod_ts) AS delivered_loads, count(DISTINCT truck_id) AS trucks_used,
       min(ticket_ts) AS first_ticket_ts, max(pod_ts) AS last_pod_ts,
       first_ticket_ts::DATE - scheduled_date AS start_delay_days
FROM {{order_rows}} o LEFT JOIN {{ticket_rows}} t ON t.order_id = o.order_id AND t.is_current
WHERE o.is_current
GROUP BY 1, 2, 3, 4
