-- The open invoice rows on a date.
SELECT *, $1 AS as_of_date, as_of_date - due_date AS days_overdue,
       {{bucket_of days_overdue}} AS aging_bucket
FROM {{invoice_rows}}
WHERE open_balance > 0
