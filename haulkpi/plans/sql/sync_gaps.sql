WITH windows AS (
  SELECT DISTINCT entity, window_start, window_end
  FROM bronze_events
  WHERE window_end > window_start
)
SELECT w.entity, w.window_end AS gap_start, min(later.window_start) AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
FROM windows w JOIN windows later ON later.entity = w.entity AND later.window_end > w.window_end
GROUP BY w.entity, w.window_end
HAVING gap_end > gap_start
