SELECT * FROM {{billing_on DATE '2024-06-30'}}
