CASE WHEN regexp_full_match(
       trim($1, ' '),
       '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?'
         || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?')
     THEN CASE WHEN regexp_matches($1, '[+-]\d\d:\d\d *$')
               THEN timezone('UTC', TRY_CAST(trim($1, ' ') AS TIMESTAMPTZ))
               ELSE TRY_CAST(trim($1, ' Z') AS TIMESTAMP) END
END
