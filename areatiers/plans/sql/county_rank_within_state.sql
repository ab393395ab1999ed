, scored AS (
  SELECT substr(GEOID, 1, 2) AS state, GEOID, customers,
    CASE WHEN customers > 0 THEN gold / customers END AS gold_share
  FROM area_tiers
)
SELECT s.state, s.GEOID, s.customers, s.gold_share,
  CASE WHEN s.gold_share IS NULL THEN NULL ELSE CAST(1 + (
    SELECT count(*) FROM scored o WHERE o.state = s.state AND o.gold_share > s.gold_share) AS INTEGER) END AS state_rank
FROM scored s
