SELECT GEOID, customers,
  CASE WHEN customers > 0 THEN bronze / customers END AS bronze_share,
  CASE WHEN customers > 0 THEN silver / customers END AS silver_share,
  CASE WHEN customers > 0 THEN gold / customers END AS gold_share
FROM area_tiers
