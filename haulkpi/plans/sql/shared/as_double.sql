CASE WHEN regexp_full_match(trim($1, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
      AND isfinite(TRY_CAST($1 AS DOUBLE))
     THEN TRY_CAST($1 AS DOUBLE) END
