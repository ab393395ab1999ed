WITH located AS (SELECT DISTINCT customer_id, substr(GEOID, 1, 5) AS county FROM customer_locations
                 WHERE customer_flag = 'True' AND customer_id IS NOT NULL AND GEOID IS NOT NULL),
rows_by AS (
  SELECT l.county, p.business_id, count(*) AS n
  FROM products p JOIN located l ON l.customer_id = p.customer_id
  WHERE p.product_tier = 1 AND p.product_max_power >= 100 AND p.product_min_power >= 50
  GROUP BY 1, 2
), shares AS (
  SELECT county, business_id, n, n / sum(n) OVER (PARTITION BY county) AS share,
    row_number() OVER (PARTITION BY county ORDER BY n DESC, business_id ASC) AS k
  FROM rows_by
)
SELECT county, count(*) AS providers, CAST(sum(n) AS BIGINT) AS offers, sum(share * share) AS hhi,
  max(CASE WHEN k = 1 THEN business_id END) AS top_business, max(CASE WHEN k = 1 THEN share END) AS top_share
FROM shares GROUP BY 1
