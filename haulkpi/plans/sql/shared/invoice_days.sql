-- Each invoice's state on each day of the first half of 2024.
SELECT day::DATE AS as_of_date, invoice_id, customer_id, open_balance,
       {{bucket_of as_of_date - due_date}} AS aging_bucket
FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-06-30', INTERVAL 1 DAY) days(day)
JOIN {{invoice_rows}} ON updated_at::DATE <= day AND invoice_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
  PARTITION BY day, invoice_id ORDER BY updated_at DESC, pulled_at DESC, record_json DESC)
