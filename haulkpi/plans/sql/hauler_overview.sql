SELECT * EXCLUDE (trucks_used, expected_pay, paid_pay) FROM {{gold_hauler_productivity_daily}}
