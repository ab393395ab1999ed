, income AS (
  SELECT GEOID, max(CAST(MedianIncome AS DECIMAL(38, 0))) AS inc
  FROM area_baselines WHERE level = 'Blocks' AND regexp_full_match(MedianIncome, '[0-9]+') GROUP BY 1
)
SELECT CASE WHEN i.inc IS NULL THEN 'unknown' WHEN i.inc < 40000 THEN 'under 40000'
            WHEN i.inc < 75000 THEN '40000-74999' WHEN i.inc < 125000 THEN '75000-124999'
            ELSE '125000 and over' END AS band,
  count(r.customer_id) AS customers,
  count(CASE WHEN r.r_all = 0 THEN r.customer_id END) AS bronze,
  count(CASE WHEN r.r_all = 1 THEN r.customer_id END) AS silver,
  count(CASE WHEN r.r_all = 2 THEN r.customer_id END) AS gold
FROM ranked r LEFT JOIN income i ON i.GEOID = substr(r.GEOID, 1, 15)
GROUP BY 1
