SELECT date_trunc('month', ticket_ts)::DATE AS ticket_month, customer_segment, region,
       count(*) AS loads, count(DISTINCT t.customer_id) AS customers
FROM {{ticket_rows}} t
LEFT JOIN {{customer_history}} h
  ON h.customer_id = t.customer_id AND valid_from <= ticket_ts
 AND (valid_to IS NULL OR valid_to > ticket_ts)
WHERE is_current AND ticket_ts IS NOT NULL
GROUP BY ALL
