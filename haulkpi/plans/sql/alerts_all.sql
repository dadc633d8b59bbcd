SELECT * FROM {{findings_on DATE '2024-06-30'}}
