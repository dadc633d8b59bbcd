WITH texts AS (
  SELECT {{first_set '$.id', '$.payItemId'}} AS pay_item_id,
         {{first_set '$.haulerId', '$.hauler.id'}} AS hauler_id,
         {{first_set '$.ticketId', '$.ticket.id'}} AS ticket_id,
         {{first_set '$.expectedAmount', '$.calculatedFreight'}} AS expected_amount,
         {{first_set '$.paidAmount', '$.actualPaidAmount'}} AS paid_amount,
         {{first_set '$.payDate', '$.paidAt'}} AS pay_date,
         {{first_set '$.lastUpdatedAt', '$.updatedAt'}} AS updated_at,
         pulled_at, record_json
  FROM {{raw_records 'hauler_pay'}}
), typed AS (
  SELECT * REPLACE (
           {{as_double expected_amount}} AS expected_amount,
           {{as_double paid_amount}} AS paid_amount,
           {{as_date pay_date}} AS pay_date,
           {{as_timestamp updated_at}} AS updated_at)
  FROM texts
)
SELECT *, {{is_current pay_item_id}} AS is_current FROM typed
