SELECT GEOID, StateName, Population, Households, MedianIncome, PovertyRate
FROM area_baselines WHERE level = '{{level}}'
