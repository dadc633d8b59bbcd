SELECT * EXCLUDE (issue_no) FROM {{schema_check}} WHERE field_name IS NOT NULL
