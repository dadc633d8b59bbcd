SELECT customer_id, count(*) AS open_invoices, sum(open_balance) AS total_open_ar,
       min(due_date) AS oldest_due_date
FROM {{invoice_rows}}
WHERE is_current AND open_balance > 0
GROUP BY ALL
