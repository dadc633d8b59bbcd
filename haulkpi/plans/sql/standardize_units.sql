SELECT ticket_id, product_id, unit, tons_per_unit, target_tons, net_tons,
       tons_per_unit IS NULL AS unknown_unit
FROM {{loads_in_tons}}
