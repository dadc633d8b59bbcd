SELECT * FROM {{aging_risk_on DATE '2024-06-30'}}
