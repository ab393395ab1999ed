WITH known AS (SELECT DISTINCT customer_id FROM customer_locations
               WHERE customer_flag = 'True' AND customer_id IS NOT NULL),
up AS (SELECT DISTINCT customer_id, business_id FROM products
       WHERE product_tier = 1 AND product_max_power >= 1000 AND product_min_power >= 200),
low AS (SELECT DISTINCT customer_id, business_id FROM products
        WHERE product_tier = 1 AND product_max_power >= 100 AND product_min_power >= 50),
gold AS (SELECT u.customer_id, min(u.business_id) AS business_id FROM up u JOIN known USING (customer_id)
         GROUP BY 1 HAVING count(*) = 1),
silver AS (SELECT l.customer_id, min(l.business_id) AS business_id FROM low l JOIN known USING (customer_id)
           WHERE NOT EXISTS (SELECT 1 FROM up WHERE up.customer_id = l.customer_id)
           GROUP BY 1 HAVING count(*) = 1),
credit AS (SELECT business_id, 1 AS g, 0 AS s FROM gold UNION ALL SELECT business_id, 0, 1 FROM silver)
SELECT business_id, CAST(sum(g) AS BIGINT) AS gold_sole, CAST(sum(s) AS BIGINT) AS silver_sole
FROM credit GROUP BY 1
