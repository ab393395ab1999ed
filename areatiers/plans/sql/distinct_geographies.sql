SELECT DISTINCT substr(GEOID, 1, {{n}}) AS area
FROM customer_locations WHERE customer_flag = 'True'
