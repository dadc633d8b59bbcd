CASE WHEN {{as_timestamp $1}} IS NOT NULL THEN TRY_CAST(trim($1, ' ')[1:10] AS DATE) END
