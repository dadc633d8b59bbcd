-- The balances of the relation "aged", by one column and bucket.
SELECT $1, count(*) AS open_invoices, sum(open_balance) AS total_open_ar,
       ifnull(sum(open_balance) FILTER (aging_bucket = 'current'), 0) AS ar_current,
       ifnull(sum(open_balance) FILTER (aging_bucket = '1_30'), 0) AS ar_1_30,
       ifnull(sum(open_balance) FILTER (aging_bucket = '31_60'), 0) AS ar_31_60,
       ifnull(sum(open_balance) FILTER (aging_bucket = '61_90'), 0) AS ar_61_90,
       ifnull(sum(open_balance) FILTER (aging_bucket = '90_plus'), 0) AS ar_90_plus,
       ifnull(sum(open_balance) FILTER (aging_bucket = 'unknown'), 0) AS ar_unknown,
       count(DISTINCT customer_id) AS customers_with_open_ar
FROM aged
GROUP BY ALL
