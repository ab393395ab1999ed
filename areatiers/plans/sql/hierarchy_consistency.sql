WITH pairs AS (
  SELECT * FROM (VALUES ('Block Groups', 'Blocks'), ('Tracts', 'Block Groups'), ('Counties', 'Tracts'),
                        ('States', 'Counties')) t(level, child)
), b AS (
  SELECT level, GEOID, CASE WHEN regexp_full_match(Population, '[0-9]+') THEN TRY_CAST(Population AS BIGINT) END AS pop
  FROM area_baselines
), parents AS (
  SELECT b.level, b.GEOID, max(pop) AS population FROM b JOIN pairs USING (level) GROUP BY 1, 2
)
SELECT p.level, p.GEOID, p.population,
  CAST(count(c.GEOID) AS BIGINT) AS children,
  CAST(coalesce(sum(c.pop), 0) AS BIGINT) AS children_population
FROM parents p JOIN pairs ON pairs.level = p.level
LEFT JOIN b c ON c.level = pairs.child AND starts_with(c.GEOID, p.GEOID)
GROUP BY p.level, p.GEOID, p.population
