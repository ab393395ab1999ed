-- Distinct base areas of level {{level}} with all-model tier counts of their customers.
, area_tiers AS (
  SELECT a.GEOID, a.StateName,
    count(r.customer_id) AS customers,
    count(CASE WHEN r.r_all = 0 THEN r.customer_id END) AS bronze,
    count(CASE WHEN r.r_all = 1 THEN r.customer_id END) AS silver,
    count(CASE WHEN r.r_all = 2 THEN r.customer_id END) AS gold
  FROM (SELECT GEOID, min(StateName) AS StateName FROM area_baselines WHERE level = '{{level}}' GROUP BY 1) a
  LEFT JOIN ranked r ON substr(r.GEOID, 1, {{n}}) = a.GEOID
  GROUP BY a.GEOID, a.StateName
)
