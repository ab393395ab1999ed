SELECT l.level, c.customer_id, c.GEOID
FROM cust c CROSS JOIN levels l
WHERE c.GEOID IS NULL OR NOT EXISTS (
  SELECT 1 FROM area_baselines b WHERE b.level = l.level AND b.GEOID = substr(c.GEOID, 1, l.n))
