SELECT as_of_date, total_open_ar, ar_90_plus, customers_with_open_ar FROM {{gold_billing_ar_daily}}
