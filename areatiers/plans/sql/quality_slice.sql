-- Product rows passing a threshold (warranted, both powers at least the minimums) within a scope.
SELECT * FROM products
WHERE product_tier = 1 AND product_max_power >= {{max_power}} AND product_min_power >= {{min_power}}
  AND ({{code}} IS NULL OR product_model = {{code}})
