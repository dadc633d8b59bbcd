-- Holds where the checkpoints are at midnight, so that every run ends on the edge of a window.
WITH planned AS (FROM {{sync_windows}} WHERE entity IN ('tickets', 'invoices')),
grown AS MATERIALIZED {{grown_log}},
runs AS (
  {{state_after_run DATE '2024-07-02'}}
  UNION ALL {{state_after_run DATE '2024-07-03'}}
  UNION ALL {{state_after_run DATE '2024-07-04'}}
)
SELECT run_end, new_rows - lag(new_rows, 1, 0) OVER (ORDER BY run_end) AS rows_landed,
       bronze_rows, plant_rows, total_open_ar, ar_90_plus,
       ((SELECT count(*) FROM alert_events) + sum(findings) OVER (ORDER BY run_end))::BIGINT
         AS alert_log_rows
FROM runs
