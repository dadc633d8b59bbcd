SELECT request_id, entity, status, retryable, record_count FROM {{checked_pages}}
