, names AS (SELECT * FROM (VALUES (0, 'Bronze'), (1, 'Silver'), (2, 'Gold')) t(r, tier))
, spread AS (
  SELECT 'C' AS scope, r_all, r_c AS r, customer_id FROM ranked
  UNION ALL SELECT 'B', r_all, r_b, customer_id FROM ranked
  UNION ALL SELECT 'A', r_all, r_a, customer_id FROM ranked
)
SELECT s.scope, a.tier AS all_tier, t.tier AS scope_tier, count(s.customer_id) AS customers
FROM spread s JOIN names a ON a.r = s.r_all JOIN names t ON t.r = s.r
GROUP BY 1, 2, 3
