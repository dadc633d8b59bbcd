SELECT * EXCLUDE (pulled_at, record_json, is_current) FROM {{customer_rows}}
