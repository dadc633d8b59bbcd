WITH states AS (
  SELECT *, [customer_name, customer_segment, region] AS attributes
  FROM {{customer_rows}}
  WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
  QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id, updated_at ORDER BY pulled_at DESC, record_json DESC)
), changes AS (
  FROM states
  QUALIFY attributes IS DISTINCT FROM
          lag(attributes) OVER (PARTITION BY customer_id ORDER BY updated_at)
)
SELECT customer_id, row_number() OVER in_time AS version_no, customer_name, customer_segment,
       region, updated_at AS valid_from, lead(updated_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY customer_id ORDER BY updated_at)
