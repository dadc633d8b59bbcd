SELECT timezone('UTC', fetched_at)::DATE AS fetch_date, entity,
       count(*) AS tries,
       count(*) FILTER (attempt > 1) AS retries,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       count(*) FILTER (http_status IN (401, 403)) AS unauthorized,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (retryable) AS passing_faults,
       count(*) FILTER (status <> 'ok' AND NOT retryable) AS fatal_faults,
       ifnull(sum(record_count), 0)::BIGINT AS records,
       avg((status <> 'ok')::INT) AS failure_rate
FROM {{checked_pages}}
GROUP BY ALL
