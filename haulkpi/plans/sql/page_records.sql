SELECT request_id, record_no, entity, record_id, record_json, has_next_page, end_cursor
FROM {{served_records}}
