WITH states AS (
  FROM {{loads}}
  WHERE ticket_id IS NOT NULL AND updated_at IS NOT NULL AND net_weight IS NOT NULL
  QUALIFY 1 = row_number() OVER (
    PARTITION BY ticket_id, updated_at ORDER BY pulled_at DESC, record_json DESC)
), successive AS (
  SELECT *, lag(net_weight) OVER (PARTITION BY ticket_id ORDER BY updated_at) AS old_weight
  FROM states
)
SELECT ticket_id, updated_at AS corrected_at, location_id, old_weight, net_weight AS new_weight,
       (net_weight - old_weight) / nullif(abs(old_weight), 0) * 100 AS change_pct,
       updated_at::DATE - ticket_ts::DATE AS days_after_ticket
FROM successive
WHERE old_weight <> net_weight
