SELECT customer_id, GEOID FROM customer_locations
WHERE customer_flag = 'True' AND ({{state}} = 'All' OR starts_with(GEOID, {{state}}))
