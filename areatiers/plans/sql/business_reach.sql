WITH known AS (SELECT DISTINCT customer_id FROM customer_locations
               WHERE customer_flag = 'True' AND customer_id IS NOT NULL)
SELECT p.business_id, count(*) AS product_rows,
  count(DISTINCT k.customer_id) AS customers,
  count(DISTINCT CASE WHEN p.product_tier = 1 AND p.product_max_power >= 100 AND p.product_min_power >= 50
                      THEN k.customer_id END) AS lower_customers,
  count(DISTINCT CASE WHEN p.product_tier = 1 AND p.product_max_power >= 1000 AND p.product_min_power >= 200
                      THEN k.customer_id END) AS upper_customers
FROM products p LEFT JOIN known k ON k.customer_id = p.customer_id
GROUP BY 1
