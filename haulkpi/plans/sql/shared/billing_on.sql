WITH aged AS {{aged_invoices $1}}
SELECT * EXCLUDE (open_invoices, ar_unknown) FROM {{bucket_totals as_of_date}}
