SELECT location_id, count(*) AS ticket_rows,
       ticket_rows - count(check_in_ts) AS missing_check_in,
       ticket_rows - count(loaded_ts) AS missing_loaded,
       ticket_rows - count(ticket_ts) AS missing_ticket_ts,
       ticket_rows - count(dispatch_assigned_ts) AS missing_assigned,
       ticket_rows - count(pod_ts) AS missing_pod,
       ticket_rows - count(target_weight) AS missing_target,
       ticket_rows - count(net_weight) AS missing_net,
       count(*) FILTER (target_weight = 0) AS zero_target,
       count(*) FILTER (
         loaded_ts < check_in_ts OR ticket_ts < loaded_ts OR pod_ts < dispatch_assigned_ts)
         AS out_of_order
FROM {{loads}}
GROUP BY location_id
