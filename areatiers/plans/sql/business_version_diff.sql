-- Customers that each business reached in the previous version and reaches in the current one.
WITH known AS (
  SELECT DISTINCT customer_id FROM customer_locations WHERE customer_flag = 'True' AND customer_id IS NOT NULL
), before AS (
  SELECT business_id, customer_id, coalesce(bool_or(product_tier = 1 AND product_max_power >= 1000 AND product_min_power >= 200), false) AS gold
  FROM products_previous JOIN known USING (customer_id) GROUP BY ALL
), after AS (
  SELECT business_id, customer_id, coalesce(bool_or(product_tier = 1 AND product_max_power >= 1000 AND product_min_power >= 200), false) AS gold
  FROM products JOIN known USING (customer_id) GROUP BY ALL
), pairs AS (
  SELECT business_id, b.gold IS NOT NULL AS was, a.gold IS NOT NULL AS is_, coalesce(b.gold, false) AS was_gold, coalesce(a.gold, false) AS is_gold
  FROM before b FULL JOIN after a USING (business_id, customer_id)
)
SELECT business_id, count(*) FILTER (was) AS previous_customers, count(*) FILTER (is_) AS current_customers,
  count(*) FILTER (is_ AND NOT was) AS gained, count(*) FILTER (was AND NOT is_) AS lost,
  count(*) FILTER (is_gold AND NOT was_gold) AS gold_gained, count(*) FILTER (was_gold AND NOT is_gold) AS gold_lost
FROM (SELECT business_id FROM products UNION SELECT business_id FROM products_previous) LEFT JOIN pairs USING (business_id)
GROUP BY business_id
