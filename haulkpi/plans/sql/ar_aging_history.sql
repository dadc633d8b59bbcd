WITH aged AS (SELECT * FROM {{invoice_days}} WHERE open_balance > 0)
SELECT * EXCLUDE (open_invoices, ar_unknown) FROM {{bucket_totals as_of_date}}
