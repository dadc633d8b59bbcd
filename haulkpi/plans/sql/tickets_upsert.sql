SELECT * EXCLUDE (pulled_at, record_json, is_current) FROM {{ticket_rows}} WHERE is_current
