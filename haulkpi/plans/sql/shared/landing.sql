-- Which windows of the relation "planned" a sync lands, and with how many rows.
WITH judged AS (
  SELECT entity, window_start, window_end, ifnull(bool_and(outcome = 'ok'), false) AS fine,
         sum(record_count) AS records
  FROM planned LEFT JOIN {{fetch_outcomes}} USING (entity, window_start, window_end)
  GROUP BY ALL
)
SELECT entity, window_start, window_end,
       bool_and(fine) OVER (PARTITION BY entity ORDER BY window_start) AS landed,
       if(landed, records, 0)::BIGINT AS rows_landed
FROM judged
