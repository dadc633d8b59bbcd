-- Ticket rows with the dates, durations and variance that the KPIs are made of.
SELECT * REPLACE (ifnull(location_id, 'Unknown') AS location_id),
       coalesce(ticket_ts, loaded_ts, check_in_ts)::DATE AS yard_date,
       coalesce(pod_ts, dispatch_assigned_ts, ticket_ts)::DATE AS delivery_date,
       coalesce(pod_ts, ticket_ts, loaded_ts)::DATE AS hauler_date,
       date_diff('minute', check_in_ts, loaded_ts) AS yard_minutes,
       date_diff('minute', loaded_ts, ticket_ts) AS ticket_minutes,
       date_diff('minute', dispatch_assigned_ts, pod_ts) AS delivery_minutes,
       ifnull(delivery_minutes <= 90, false)::INT AS on_time_flag,
       abs((net_weight - target_weight) / nullif(target_weight, 0)) * 100 AS variance
FROM {{ticket_rows}}
