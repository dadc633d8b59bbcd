WITH factors AS (
  SELECT product_id, {{plain_unit}} AS unit, arg_max(tons_per_unit, factor_id) AS tons_per_unit
  FROM unit_factors
  WHERE isfinite(tons_per_unit) AND tons_per_unit > 0
  GROUP BY ALL
)
SELECT *, target_weight * tons_per_unit AS target_tons, net_weight * tons_per_unit AS net_tons
FROM (SELECT *, {{plain_unit}} AS unit FROM {{loads}}) LEFT JOIN factors USING (product_id, unit)
