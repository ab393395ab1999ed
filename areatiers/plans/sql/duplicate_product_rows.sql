SELECT business_id, customer_id, block_geoid, product_model, product_max_power, product_min_power,
  product_tier, source_file, reported_at, received_at, count(*) AS copies
FROM products GROUP BY ALL HAVING count(*) >= 2
