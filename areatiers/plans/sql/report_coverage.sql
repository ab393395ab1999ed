SELECT l.level,
  CAST(count(c.customer_id) AS BIGINT) AS customers,
  CAST(count(CASE WHEN EXISTS (SELECT 1 FROM area_baselines b WHERE b.level = l.level
                               AND b.GEOID = substr(c.GEOID, 1, l.n)) THEN c.customer_id END) AS BIGINT) AS covered,
  CAST(coalesce(sum(CASE WHEN c.customer_id IS NOT NULL THEN
      (SELECT count(*) FROM area_baselines b WHERE b.level = l.level AND b.GEOID = substr(c.GEOID, 1, l.n)) END), 0) AS BIGINT) AS reported
FROM levels l LEFT JOIN cust c ON true
GROUP BY l.level
