WITH texts AS (
  SELECT {{first_set '$.id', '$.invoiceId'}} AS invoice_id,
         {{first_set '$.customerId', '$.customer.id'}} AS customer_id,
         {{first_set '$.invoiceDate', '$.issuedDate'}} AS invoice_date,
         {{first_set '$.dueDate', '$.paymentDueDate'}} AS due_date,
         {{first_set '$.amount', '$.invoiceAmount'}} AS invoice_amount,
         {{first_set '$.openBalance', '$.balanceDue'}} AS open_balance,
         ifnull(j ->> 'status', 'UNKNOWN') AS status,
         {{first_set '$.lastUpdatedAt', '$.updatedAt'}} AS updated_at,
         pulled_at, record_json
  FROM {{raw_records 'invoices'}}
), typed AS (
  SELECT * REPLACE (
           {{as_date invoice_date}} AS invoice_date,
           {{as_date due_date}} AS due_date,
           {{as_double invoice_amount}} AS invoice_amount,
           {{as_double open_balance}} AS open_balance,
           {{as_timestamp updated_at}} AS updated_at)
  FROM texts
)
SELECT *, {{is_current invoice_id}} AS is_current FROM typed
