SELECT ticket_id, t.hauler_id, count(pay_item_id) AS pay_items,
       sum(expected_amount) AS expected_pay, sum(paid_amount) AS paid_pay,
       CASE WHEN count(t.is_current) = 0 THEN 'orphan_pay'
            WHEN t.hauler_id IS NULL AND pay_items = 0 THEN 'no_hauler'
            WHEN bool_or(p.hauler_id <> t.hauler_id) THEN 'hauler_mismatch'
            WHEN paid_pay IS NULL THEN 'unpaid'
            ELSE 'matched' END AS status
FROM (FROM {{ticket_rows}} WHERE is_current) t
FULL JOIN (FROM {{pay_rows}} WHERE is_current) p USING (ticket_id)
GROUP BY 1, 2
