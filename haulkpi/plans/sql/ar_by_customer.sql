WITH aged AS (SELECT * FROM {{aged_invoices DATE '2024-06-30'}} WHERE is_current)
SELECT owed.customer_id, customer_name, customer_segment, region,
       owed.* EXCLUDE (customer_id, customers_with_open_ar)
FROM {{bucket_totals customer_id}} owed
LEFT JOIN {{customer_rows}} known ON known.customer_id = owed.customer_id AND known.is_current
