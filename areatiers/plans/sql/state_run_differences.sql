-- National ranks use every product row; state ranks only rows recorded in the state.
, both_runs AS (
  SELECT c.customer_id, c.GEOID, m.scope,
    CASE WHEN EXISTS (SELECT 1 FROM products p WHERE p.customer_id = c.customer_id
                      AND (m.code IS NULL OR p.product_model = m.code) AND p.product_tier = 1
                      AND p.product_max_power >= 1000 AND p.product_min_power >= 200) THEN 2
         WHEN EXISTS (SELECT 1 FROM products p WHERE p.customer_id = c.customer_id
                      AND (m.code IS NULL OR p.product_model = m.code) AND p.product_tier = 1
                      AND p.product_max_power >= 100 AND p.product_min_power >= 50) THEN 1 ELSE 0 END AS n,
    CASE WHEN EXISTS (SELECT 1 FROM products p WHERE p.customer_id = c.customer_id
                      AND starts_with(p.block_geoid, '{{state}}')
                      AND (m.code IS NULL OR p.product_model = m.code) AND p.product_tier = 1
                      AND p.product_max_power >= 1000 AND p.product_min_power >= 200) THEN 2
         WHEN EXISTS (SELECT 1 FROM products p WHERE p.customer_id = c.customer_id
                      AND starts_with(p.block_geoid, '{{state}}')
                      AND (m.code IS NULL OR p.product_model = m.code) AND p.product_tier = 1
                      AND p.product_max_power >= 100 AND p.product_min_power >= 50) THEN 1 ELSE 0 END AS s
  FROM cust c
  CROSS JOIN (SELECT * FROM (VALUES ('All', NULL), ('C', 4), ('B', 2), ('A', 1)) t(scope, code)) m
  WHERE c.customer_id IS NOT NULL AND starts_with(c.GEOID, '{{state}}')
), names AS (SELECT * FROM (VALUES (0, 'Bronze'), (1, 'Silver'), (2, 'Gold')) t(r, tier))
SELECT b.customer_id, b.GEOID, b.scope, nn.tier AS national_tier, sn.tier AS state_tier
FROM both_runs b JOIN names nn ON nn.r = b.n JOIN names sn ON sn.r = b.s
WHERE b.n <> b.s
