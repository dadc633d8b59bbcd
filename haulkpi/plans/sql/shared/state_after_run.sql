-- What a warehouse holds after the run at midnight on a date, given the final log "grown".
WITH bronze_events AS (FROM grown WHERE NOT is_new OR timezone('UTC', window_end) <= $1)
SELECT $1::TIMESTAMP AS run_end,
       (SELECT count(*) FROM bronze_events WHERE is_new) AS new_rows,
       (SELECT count(*) FROM bronze_events) AS bronze_rows,
       (SELECT count(*) FROM {{gold_plant_ops_daily}}) AS plant_rows,
       (SELECT total_open_ar FROM {{billing_on $1}}) AS total_open_ar,
       (SELECT ar_90_plus FROM {{billing_on $1}}) AS ar_90_plus,
       (SELECT count(*) FROM {{findings_on $1}}) AS findings
