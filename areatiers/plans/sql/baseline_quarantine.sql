WITH lv AS (
  SELECT * FROM (VALUES ('Blocks', 15), ('Block Groups', 12), ('Tracts', 11), ('Counties', 5), ('States', 2)) t(level, n)
), copies AS (SELECT level, GEOID, count(*) AS k FROM area_baselines GROUP BY 1, 2)
SELECT b.GEOID, b.level, list_filter([
    CASE WHEN lv.level IS NULL THEN 'level' END,
    CASE WHEN lv.n IS NULL OR NOT regexp_full_match(b.GEOID, '[0-9]+') OR length(b.GEOID) <> lv.n THEN 'GEOID' END,
    CASE WHEN c.k > 1 THEN 'repeated' END,
    CASE WHEN NOT coalesce(regexp_full_match(b.Population, '[0-9]+'), false) THEN 'Population' END
  ], lambda x: x IS NOT NULL) AS reasons
FROM area_baselines b LEFT JOIN lv ON lv.level = b.level
LEFT JOIN copies c ON c.level = b.level AND c.GEOID = b.GEOID
