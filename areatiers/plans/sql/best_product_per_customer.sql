WITH known AS (SELECT DISTINCT customer_id FROM customer_locations
               WHERE customer_flag = 'True' AND customer_id IS NOT NULL),
q AS (
  SELECT p.*, CASE WHEN product_tier = 1 AND product_max_power >= 1000 AND product_min_power >= 200 THEN 2
                   WHEN product_tier = 1 AND product_max_power >= 100 AND product_min_power >= 50 THEN 1
                   ELSE 0 END AS quality
  FROM products p JOIN known USING (customer_id)
), o AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY quality DESC,
      product_max_power DESC NULLS LAST, product_min_power DESC NULLS LAST,
      business_id ASC NULLS FIRST, product_model ASC NULLS FIRST, source_file ASC NULLS FIRST,
      received_at ASC NULLS FIRST, product_tier ASC NULLS FIRST) AS k
  FROM q
)
SELECT customer_id, business_id, product_model, product_max_power, product_min_power, product_tier,
  CAST(quality AS INTEGER) AS quality
FROM o WHERE k = 1
