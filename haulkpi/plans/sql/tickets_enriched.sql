SELECT ticket_id, t.updated_at, t.order_id, t.customer_id, net_weight, job_id, phase_id,
       customer_name, customer_segment, region
FROM {{ticket_rows}} t
LEFT JOIN {{order_rows}} o ON o.order_id = t.order_id AND o.is_current
LEFT JOIN {{customer_rows}} c ON c.customer_id = t.customer_id AND c.is_current
