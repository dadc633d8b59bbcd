WITH tickets AS (FROM {{ticket_rows}} WHERE is_current), customers AS {{customer_rows}},
orphans(link, missing_id, referrer) AS (
  SELECT 'ticket_order', order_id, ticket_id FROM tickets ANTI JOIN {{order_rows}} USING (order_id)
  UNION ALL
  SELECT 'ticket_customer', customer_id, ticket_id
  FROM tickets ANTI JOIN customers USING (customer_id)
  UNION ALL
  SELECT 'event_ticket', ticket_id, dispatch_event_id
  FROM {{event_rows}} ANTI JOIN tickets USING (ticket_id) WHERE is_current
  UNION ALL
  SELECT 'invoice_customer', customer_id, invoice_id
  FROM {{invoice_rows}} ANTI JOIN customers USING (customer_id) WHERE is_current
  UNION ALL
  SELECT 'pay_ticket', ticket_id, pay_item_id
  FROM {{pay_rows}} ANTI JOIN tickets USING (ticket_id) WHERE is_current
)
SELECT link, missing_id, count(*) AS referring_records, min(referrer) AS first_referrer
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY ALL
