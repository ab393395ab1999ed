SELECT *, list_filter([
    CASE WHEN customer_id IS NULL OR customer_id = '' OR regexp_matches(customer_id, '^\s|\s$') THEN 'customer_id' END,
    CASE WHEN NOT coalesce(regexp_full_match(block_geoid, '[0-9]{15}'), false) THEN 'block_geoid' END,
    CASE WHEN product_model IS NULL OR product_model NOT IN (1, 2, 4) THEN 'product_model' END,
    CASE WHEN product_max_power IS NULL OR product_min_power IS NULL OR product_max_power < 0
           OR product_min_power < 0 OR product_min_power > product_max_power THEN 'power' END,
    CASE WHEN product_tier IS NULL OR product_tier NOT IN (0, 1) THEN 'product_tier' END
  ], lambda x: x IS NOT NULL) AS reasons
FROM products
