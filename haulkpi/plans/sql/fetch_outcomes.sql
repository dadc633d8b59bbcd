SELECT entity, window_start, window_end, shard_id, outcome,
       count(*) FILTER (verdict = 'ok') AS pages_read,
       sum(if(outcome = 'ok', record_count, 0))::BIGINT AS record_count
FROM {{chain_steps}}
GROUP BY ALL
