SELECT as_of_date, 'ar_aging_risk' AS name, 'high' AS severity,
       printf('%s ar_90_plus=%.2f', as_of_date::VARCHAR, ar_90_plus) AS details
FROM {{billing_on $1}}
WHERE ar_90_plus > 10000
