WITH RECURSIVE proofs AS MATERIALIZED (
  SELECT *, floor(latitude * 512)::BIGINT AS y, floor(longitude * 512)::BIGINT AS x
  FROM {{points}}
  WHERE event_type = 'POD'
), dense AS MATERIALIZED (
  SELECT y, x FROM proofs GROUP BY ALL HAVING count(*) >= 3
), reach(y, x, other_y, other_x) AS (
  SELECT y, x, y, x FROM dense
  UNION
  SELECT reach.y, reach.x, dense.y, dense.x
  FROM reach JOIN dense ON abs(dense.y - other_y) <= 1 AND abs(dense.x - other_x) <= 1
), sites AS (
  SELECT y, x, min([other_y, other_x]) AS site FROM reach GROUP BY ALL
)
SELECT site[1] AS site_row, site[2] AS site_col, count(DISTINCT [y, x]) AS cells,
       count(*) AS points, count(DISTINCT ticket_id) AS tickets,
       avg(latitude) AS latitude, avg(longitude) AS longitude
FROM proofs JOIN sites USING (y, x)
GROUP BY ALL
