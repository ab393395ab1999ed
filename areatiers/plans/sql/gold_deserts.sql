SELECT GEOID, StateName, customers, silver, bronze
FROM area_tiers WHERE customers >= {{min_customers}} AND gold = 0
