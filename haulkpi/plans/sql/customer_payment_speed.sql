WITH invoices AS (
  SELECT *, min(updated_at::DATE) FILTER (open_balance <= 0) OVER (PARTITION BY invoice_id)
              AS settled_on
  FROM {{invoice_rows}}
  QUALIFY is_current AND invoice_amount > 0
)
SELECT customer_id, count(*) AS invoices, count(settled_on) AS settled_invoices,
       sum(invoice_amount) AS invoiced_amount,
       sum((settled_on - invoice_date) * invoice_amount)
         / sum(invoice_amount) FILTER (settled_on - invoice_date IS NOT NULL) AS days_to_pay,
       avg(ifnull(settled_on <= due_date, false)::INT) FILTER (due_date < DATE '2024-06-30')
         AS paid_in_time_rate
FROM invoices
GROUP BY customer_id
