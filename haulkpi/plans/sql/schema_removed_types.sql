SELECT * EXCLUDE (issue_no, field_name) FROM {{schema_check}} WHERE field_name IS NULL
