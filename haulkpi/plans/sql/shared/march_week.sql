-- The daily windows of some entities from 4 to 11 March.
SELECT *, window_start + INTERVAL 24 HOUR AS window_end
FROM (
  SELECT entity,
         unnest(range(TIMESTAMPTZ '2024-03-04 00:00:00+00', TIMESTAMPTZ '2024-03-11 00:00:00+00',
                      INTERVAL 24 HOUR)) AS window_start
  FROM unnest([$1]) chosen(entity)
)
