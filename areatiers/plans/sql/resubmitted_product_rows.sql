SELECT business_id, customer_id, block_geoid, product_model, product_max_power, product_min_power,
  product_tier, reported_at, count(DISTINCT source_file) AS files,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM products GROUP BY ALL HAVING count(DISTINCT source_file) >= 2
