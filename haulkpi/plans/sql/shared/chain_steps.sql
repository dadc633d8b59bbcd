-- The requests that each fetch makes, one after the other, up to the first beyond the page limit.
WITH RECURSIVE tries AS (
  SELECT * FROM {{checked_pages}}
  QUALIFY 4 >= row_number() OVER (
    PARTITION BY entity, window_start, window_end, shard_id, after_cursor
    ORDER BY attempt, request_id)
), answers AS MATERIALIZED (
  SELECT entity, window_start, window_end, shard_id, after_cursor, request_id, record_count,
         has_next_page, end_cursor, if(retryable, 'exhausted', status) AS verdict
  FROM tries
  QUALIFY 1 = row_number() OVER (
    PARTITION BY entity, window_start, window_end, shard_id, after_cursor
    ORDER BY retryable, attempt, request_id)
), steps AS (
  SELECT DISTINCT entity, window_start, window_end, shard_id, 0 AS page_no, 'ok' AS verdict,
         NULL::BIGINT AS request_id, 0::BIGINT AS record_count, true AS has_next_page,
         NULL::VARCHAR AS end_cursor
  FROM api_pages
  UNION ALL
  SELECT s.entity, s.window_start, s.window_end, s.shard_id, s.page_no + 1,
         if(s.page_no = 2000, 'page_limit', ifnull(a.verdict, 'no_response')),
         a.request_id, a.record_count, a.has_next_page, a.end_cursor
  FROM steps s
  LEFT JOIN answers a
    ON a.entity = s.entity AND a.window_start = s.window_start AND a.window_end = s.window_end
   AND a.shard_id = s.shard_id AND a.after_cursor IS NOT DISTINCT FROM s.end_cursor
  WHERE s.verdict = 'ok' AND s.has_next_page
)
SELECT *, arg_max(verdict, page_no) OVER (PARTITION BY entity, window_start, window_end, shard_id)
            AS outcome
FROM steps
WHERE page_no > 0
