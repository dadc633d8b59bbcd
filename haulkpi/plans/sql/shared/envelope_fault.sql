CASE WHEN json_type($1) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
     WHEN json_extract($1, '$.errors')::VARCHAR
          NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{}') THEN 'api_errors'
     WHEN NOT json_exists($1, '$.data') THEN 'no_data' END
