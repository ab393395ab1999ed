SELECT CAST(row_number() OVER (ORDER BY gold / customers DESC, customers DESC, GEOID ASC) AS INTEGER) AS rank,
  GEOID, StateName, customers, gold / customers AS gold_share
FROM area_tiers WHERE customers >= {{min_customers}}
ORDER BY rank LIMIT {{k}}
