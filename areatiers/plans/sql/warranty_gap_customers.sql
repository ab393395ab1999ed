SELECT customer_id, GEOID, CASE r_all WHEN 0 THEN 'Bronze' ELSE 'Silver' END AS tier
FROM ranked r
WHERE customer_id IS NOT NULL AND r_all < 2
  AND EXISTS (SELECT 1 FROM products p WHERE p.customer_id = r.customer_id
              AND p.product_max_power >= 1000 AND p.product_min_power >= 200
              AND (p.product_tier IS NULL OR p.product_tier <> 1))
