WITH RECURSIVE buckets AS (
  SELECT unnest(['current', '1_30', '31_60', '61_90', '90_plus', 'unknown', 'closed']) AS bucket
), month_ends AS (
  SELECT month(as_of_date) AS month_no, invoice_id, greatest(open_balance, 0) AS balance,
         if(open_balance > 0, aging_bucket, 'closed') AS bucket
  FROM {{invoice_days}}
  WHERE as_of_date = last_day(as_of_date)
), moves AS (
  SELECT earlier.bucket, later.bucket AS target, count(*) AS times
  FROM month_ends earlier
  JOIN month_ends later
    ON later.invoice_id = earlier.invoice_id AND later.month_no = earlier.month_no + 1
  GROUP BY ALL
), rates AS MATERIALIZED (
  SELECT bucket, ifnull(target, bucket) AS target,
         ifnull(times / sum(times) OVER (PARTITION BY bucket), 1) AS rate
  FROM buckets LEFT JOIN moves USING (bucket)
  UNION ALL
  SELECT bucket, bucket, 0 FROM buckets
), projected AS (
  SELECT 0 AS months_ahead, bucket, ifnull(sum(balance) FILTER (month_no = 6), 0) AS amount
  FROM buckets LEFT JOIN month_ends USING (bucket)
  GROUP BY bucket
  UNION ALL
  SELECT months_ahead + 1, target, sum(amount * rate)
  FROM projected JOIN rates USING (bucket)
  WHERE months_ahead < 12
  GROUP BY ALL
)
SELECT * FROM projected
