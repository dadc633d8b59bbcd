CASE WHEN $1 > 90 THEN '90_plus' WHEN $1 > 60 THEN '61_90' WHEN $1 > 30 THEN '31_60'
     WHEN $1 > 0 THEN '1_30' WHEN $1 <= 0 THEN 'current' ELSE 'unknown' END
