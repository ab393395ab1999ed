SELECT p.business_id, p.customer_id, p.block_geoid, p.source_file,
  CASE WHEN p.block_geoid IS NULL THEN NULL
       ELSE NOT EXISTS (SELECT 1 FROM cust c WHERE c.customer_id = p.customer_id
                        AND substr(c.GEOID, 1, 2) = substr(p.block_geoid, 1, 2)) END AS state_differs
FROM products p
WHERE EXISTS (SELECT 1 FROM cust c WHERE c.customer_id = p.customer_id)
  AND (p.block_geoid IS NULL
       OR NOT EXISTS (SELECT 1 FROM cust c WHERE c.customer_id = p.customer_id AND c.GEOID = p.block_geoid))
