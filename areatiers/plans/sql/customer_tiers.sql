-- Actual customer rows with their tier rank per model scope, decided with EXISTS:
-- 2 when some product row of the same customer id passes the upper threshold in the
-- scope, 1 when one passes the lower, else 0.  A shared prefix for the report SQL.
-- {{customer_where}} and {{product_where}} narrow the customers and products taking part.
WITH cust AS (
  SELECT customer_id, GEOID FROM customer_locations
  WHERE customer_flag = 'True' AND ({{customer_where}})
), prod AS (
  SELECT * FROM products WHERE ({{product_where}})
), ranked AS (
  SELECT c.customer_id, c.GEOID,
    CASE WHEN EXISTS (SELECT 1 FROM prod p WHERE p.customer_id = c.customer_id
                      AND p.product_tier = 1 AND p.product_max_power >= 1000 AND p.product_min_power >= 200) THEN 2
         WHEN EXISTS (SELECT 1 FROM prod p WHERE p.customer_id = c.customer_id
                      AND p.product_tier = 1 AND p.product_max_power >= 100 AND p.product_min_power >= 50) THEN 1
         ELSE 0 END AS r_all,
    CASE WHEN EXISTS (SELECT 1 FROM prod p WHERE p.customer_id = c.customer_id AND p.product_model = 4
                      AND p.product_tier = 1 AND p.product_max_power >= 1000 AND p.product_min_power >= 200) THEN 2
         WHEN EXISTS (SELECT 1 FROM prod p WHERE p.customer_id = c.customer_id AND p.product_model = 4
                      AND p.product_tier = 1 AND p.product_max_power >= 100 AND p.product_min_power >= 50) THEN 1
         ELSE 0 END AS r_c,
    CASE WHEN EXISTS (SELECT 1 FROM prod p WHERE p.customer_id = c.customer_id AND p.product_model = 2
                      AND p.product_tier = 1 AND p.product_max_power >= 1000 AND p.product_min_power >= 200) THEN 2
         WHEN EXISTS (SELECT 1 FROM prod p WHERE p.customer_id = c.customer_id AND p.product_model = 2
                      AND p.product_tier = 1 AND p.product_max_power >= 100 AND p.product_min_power >= 50) THEN 1
         ELSE 0 END AS r_b,
    CASE WHEN EXISTS (SELECT 1 FROM prod p WHERE p.customer_id = c.customer_id AND p.product_model = 1
                      AND p.product_tier = 1 AND p.product_max_power >= 1000 AND p.product_min_power >= 200) THEN 2
         WHEN EXISTS (SELECT 1 FROM prod p WHERE p.customer_id = c.customer_id AND p.product_model = 1
                      AND p.product_tier = 1 AND p.product_max_power >= 100 AND p.product_min_power >= 50) THEN 1
         ELSE 0 END AS r_a
  FROM cust c
)
