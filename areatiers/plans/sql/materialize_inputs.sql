SELECT 'customers' AS copy, count(*) AS "rows" FROM customer_locations WHERE customer_flag = 'True'
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT level, count(*) FROM area_baselines
  WHERE level IN ('Blocks', 'Block Groups', 'Tracts', 'Counties', 'States') GROUP BY level
