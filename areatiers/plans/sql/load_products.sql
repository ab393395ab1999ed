SELECT customer_id, block_geoid, product_model, product_max_power, product_min_power, product_tier
FROM products WHERE ({{state}} = 'All' OR starts_with(block_geoid, {{state}}))
