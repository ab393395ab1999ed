-- Distinct customers per area (the first {{n}} characters) by their tiers in both versions.
WITH customers AS (
  SELECT DISTINCT 'before' AS version, customer_id, substr(GEOID, 1, {{n}}) AS area
  FROM customer_locations_previous WHERE customer_flag = 'True' AND customer_id IS NOT NULL AND GEOID IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'after', customer_id, substr(GEOID, 1, {{n}})
  FROM customer_locations WHERE customer_flag = 'True' AND customer_id IS NOT NULL AND GEOID IS NOT NULL
), offers AS (
  SELECT 'before' AS version, customer_id, product_max_power AS hi, product_min_power AS lo FROM products_previous WHERE product_tier = 1
  UNION ALL
  SELECT 'after', customer_id, product_max_power, product_min_power FROM products WHERE product_tier = 1
), tiers AS (
  SELECT *, CASE WHEN (version, customer_id) IN (SELECT (version, customer_id) FROM offers WHERE hi >= 1000 AND lo >= 200) THEN 'Gold'
                 WHEN (version, customer_id) IN (SELECT (version, customer_id) FROM offers WHERE hi >= 100 AND lo >= 50) THEN 'Silver'
                 ELSE 'Bronze' END AS tier
  FROM customers
)
SELECT area, coalesce(b.tier, 'Absent') AS previous_tier, coalesce(a.tier, 'Absent') AS current_tier, count(*) AS customers
FROM (SELECT * FROM tiers WHERE version = 'before') b
FULL JOIN (SELECT * FROM tiers WHERE version = 'after') a USING (customer_id, area)
GROUP BY ALL
