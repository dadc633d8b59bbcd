WITH id_keys(entity, fallback) AS (
  VALUES ('tickets', 'ticketId'), ('orders', 'orderId'), ('dispatch_events', 'eventId'),
         ('customers', 'customerId'), ('invoices', 'invoiceId'), ('hauler_pay', 'payItemId')
), records AS (
  SELECT entity, j, false AS landed FROM {{served_records}}
  UNION ALL
  SELECT entity, TRY_CAST(record_json AS JSON), true FROM bronze_events
), versions AS (
  SELECT entity, landed, ifnull(j ->> '$.id', j ->> ('$.' || fallback)) AS record_id,
         {{first_set '$.lastUpdatedAt', '$.updatedAt'}} AS updated,
         {{as_timestamp updated}} AS updated_at
  FROM records JOIN id_keys USING (entity)
), stored AS (FROM versions WHERE landed)
SELECT DISTINCT entity, record_id, updated_at,
       EXISTS (FROM stored WHERE stored.entity = v.entity AND stored.record_id = v.record_id)
         AS id_known
FROM versions v JOIN sync_state USING (entity)
ANTI JOIN stored USING (entity, record_id, updated_at)
WHERE NOT landed AND record_id IS NOT NULL AND updated_at < timezone('UTC', last_synced_at)
