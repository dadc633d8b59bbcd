SELECT as_of_date, bucket, amount
FROM {{gold_billing_ar_daily}}
UNPIVOT (amount FOR bucket IN (ar_current, ar_1_30, ar_31_60, ar_61_90, ar_90_plus))
