SELECT ticket_id, service_date, hauler_id, expected_pay, paid_pay
FROM {{hauler_activity}} LEFT JOIN {{hauler_pay_daily}} USING (service_date, hauler_id)
