SELECT pay_date AS service_date, hauler_id,
       sum(expected_amount) AS expected_pay, sum(paid_amount) AS paid_pay
FROM {{pay_rows}}
GROUP BY ALL
