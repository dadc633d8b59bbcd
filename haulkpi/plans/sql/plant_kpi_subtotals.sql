SELECT concat(if(grouping(location_id) = 0, 'L', '-'), if(grouping(product_id) = 0, 'P', '-'),
              if(grouping(customer_segment) = 0, 'S', '-')) AS grain,
       location_id, product_id, customer_segment, count(DISTINCT ticket_id) AS tickets_count,
       avg(yard_minutes) AS avg_time_in_yard_minutes, avg(variance) AS avg_load_variance_pct
FROM {{loads}} t LEFT JOIN {{customer_rows}} c ON c.customer_id = t.customer_id AND c.is_current
WHERE yard_date IS NOT NULL
GROUP BY CUBE (location_id, product_id, customer_segment)
HAVING count(*) > 0
