WITH RECURSIVE uses AS MATERIALIZED (
  SELECT hauler_id, truck_id, count(*) AS loads
  FROM {{ticket_rows}}
  WHERE is_current AND hauler_id IS NOT NULL
  GROUP BY ALL
), reach(hauler_id, other) AS (
  SELECT hauler_id, hauler_id FROM uses
  UNION
  SELECT reach.hauler_id, theirs.hauler_id
  FROM reach JOIN uses own ON own.hauler_id = other JOIN uses theirs USING (truck_id)
)
SELECT reach.hauler_id, min(other) AS group_id, count(DISTINCT other) AS group_haulers,
       count(DISTINCT truck_id) AS group_trucks, sum(loads)::BIGINT AS group_loads
FROM reach JOIN uses ON uses.hauler_id = other
GROUP BY ALL
