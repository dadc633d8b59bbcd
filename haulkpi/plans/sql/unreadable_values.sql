WITH fields(entity, field_name, kind, first_path, second_path) AS (
  VALUES ('tickets', 'target_weight', 'number', 'targetWeight', 'targetNetWeight'),
         ('tickets', 'net_weight', 'number', 'netWeight', 'actualNetWeight'),
         ('tickets', 'check_in_ts', 'time', 'checkInTimestamp', 'inYard.checkInAt'),
         ('tickets', 'loaded_ts', 'time', 'loadedTimestamp', 'loadedAt'),
         ('tickets', 'ticket_ts', 'time', 'ticketTimestamp', 'issuedAt'),
         ('tickets', 'dispatch_assigned_ts', 'time',
          'dispatchAssignedTimestamp', 'dispatch.assignedAt'),
         ('tickets', 'pod_ts', 'time', 'podTimestamp', 'proofOfDelivery.deliveredAt'),
         ('orders', 'scheduled_date', 'time', 'scheduledDate', 'dispatchDate'),
         ('dispatch_events', 'event_ts', 'time', 'eventTimestamp', 'createdAt'),
         ('dispatch_events', 'latitude', 'number', 'latitude', 'position.latitude'),
         ('dispatch_events', 'longitude', 'number', 'longitude', 'position.longitude'),
         ('invoices', 'invoice_date', 'time', 'invoiceDate', 'issuedDate'),
         ('invoices', 'due_date', 'time', 'dueDate', 'paymentDueDate'),
         ('invoices', 'invoice_amount', 'number', 'amount', 'invoiceAmount'),
         ('invoices', 'open_balance', 'number', 'openBalance', 'balanceDue'),
         ('hauler_pay', 'expected_amount', 'number', 'expectedAmount', 'calculatedFreight'),
         ('hauler_pay', 'paid_amount', 'number', 'paidAmount', 'actualPaidAmount'),
         ('hauler_pay', 'pay_date', 'time', 'payDate', 'paidAt')
  UNION ALL
  SELECT unnest(['tickets', 'orders', 'dispatch_events', 'customers', 'invoices', 'hauler_pay']),
         'updated_at', 'time', 'lastUpdatedAt', 'updatedAt'
), given AS (
  SELECT entity, field_name, kind, timezone('UTC', pulled_at) AS pulled_at,
         coalesce(json_extract_string(TRY_CAST(record_json AS JSON), '$.' || first_path),
                  json_extract_string(TRY_CAST(record_json AS JSON), '$.' || second_path)) AS text
  FROM bronze_events JOIN fields USING (entity)
)
SELECT entity, field_name, text, count(*) AS row_count,
       min(pulled_at) AS first_pulled_at, max(pulled_at) AS last_pulled_at
FROM given
WHERE text IS NOT NULL
  AND if(kind = 'number', {{as_double text}} IS NULL, {{as_timestamp text}} IS NULL)
GROUP BY ALL
