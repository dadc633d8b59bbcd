WITH texts AS (
  SELECT {{first_set '$.id', '$.customerId'}} AS customer_id,
         {{first_set '$.name', '$.customerName'}} AS customer_name,
         ifnull(j ->> 'segment', 'Unclassified') AS customer_segment,
         ifnull(j ->> 'region', 'Unknown') AS region,
         {{first_set '$.lastUpdatedAt', '$.updatedAt'}} AS updated_at,
         pulled_at, record_json
  FROM {{raw_records 'customers'}}
), typed AS (
  SELECT * REPLACE ({{as_timestamp updated_at}} AS updated_at) FROM texts
)
SELECT *, {{is_current customer_id}} AS is_current FROM typed
