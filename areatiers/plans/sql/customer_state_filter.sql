SELECT * FROM customer_locations WHERE starts_with(GEOID, '{{state}}')
