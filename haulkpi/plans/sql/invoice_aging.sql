SELECT as_of_date, invoice_id, customer_id, open_balance, days_overdue, aging_bucket
FROM {{aged_invoices DATE '2024-06-30'}}
