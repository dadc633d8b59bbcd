WITH texts AS (
  SELECT {{first_set '$.id', '$.orderId'}} AS order_id,
         {{first_set '$.jobId', '$.job.id'}} AS job_id,
         {{first_set '$.phaseId', '$.phase.id'}} AS phase_id,
         {{first_set '$.customerId', '$.customer.id'}} AS customer_id,
         ifnull(j ->> 'status', 'UNKNOWN') AS status,
         {{first_set '$.scheduledDate', '$.dispatchDate'}} AS scheduled_date,
         {{first_set '$.lastUpdatedAt', '$.updatedAt'}} AS updated_at,
         pulled_at, record_json
  FROM {{raw_records 'orders'}}
), typed AS (
  SELECT * REPLACE (
           {{as_date scheduled_date}} AS scheduled_date, {{as_timestamp updated_at}} AS updated_at)
  FROM texts
)
SELECT *, {{is_current order_id}} AS is_current FROM typed
