WITH x AS (SELECT business_id, substr(block_geoid, 1, 2) AS state, customer_id FROM products
           WHERE block_geoid IS NOT NULL),
t AS (SELECT business_id, count(*) AS total FROM x GROUP BY 1)
SELECT x.business_id, x.state, count(*) AS "rows", count(DISTINCT x.customer_id) AS customers,
  count(*) / any_value(t.total) AS share
FROM x JOIN t USING (business_id) GROUP BY 1, 2
