-- Each customer in the finest area that still has {{k}} customers whom no finer one publishes.
WITH latest AS (
    SELECT customer_id, arg_max(GEOID, (updated_at, GEOID)) AS g FROM customer_locations
    WHERE customer_flag = 'True' AND customer_id IS NOT NULL AND regexp_full_match(GEOID, '[0-9]{15}') GROUP BY customer_id
), best AS (
    SELECT customer_id, max(CASE WHEN product_max_power >= 1000 AND product_min_power >= 200 THEN 2 ELSE 1 END) AS r FROM products
    WHERE product_tier = 1 AND product_max_power >= 100 AND product_min_power >= 50 GROUP BY customer_id
), c0 AS (
    SELECT g, coalesce(r, 0) AS r FROM latest LEFT JOIN best USING (customer_id)
), c1 AS (SELECT *, count(*) OVER (PARTITION BY g) >= {{k}} AS blocks FROM c0
), c2 AS (SELECT *, NOT blocks AND count(*) FILTER (NOT blocks) OVER (PARTITION BY left(g, 12)) >= {{k}} AS groups_ FROM c1
), c3 AS (SELECT *, blocks OR groups_ AS done3, NOT done3 AND count(*) FILTER (NOT (blocks OR groups_)) OVER (PARTITION BY left(g, 11)) >= {{k}} AS tracts FROM c2
), c4 AS (SELECT *, done3 OR tracts AS done4, NOT done4 AND count(*) FILTER (NOT (done3 OR tracts)) OVER (PARTITION BY left(g, 5)) >= {{k}} AS counties FROM c3
), c5 AS (SELECT *, done4 OR counties AS done5, NOT done5 AND count(*) FILTER (NOT (done4 OR counties)) OVER (PARTITION BY left(g, 2)) >= {{k}} AS states FROM c4
), named AS (
    SELECT r, CASE WHEN blocks THEN ['Blocks', g] WHEN groups_ THEN ['Block Groups', left(g, 12)] WHEN tracts THEN ['Tracts', left(g, 11)]
                   WHEN counties THEN ['Counties', left(g, 5)] WHEN states THEN ['States', left(g, 2)] END AS a
    FROM c5
)
SELECT a[1] AS level, a[2] AS area, count(*) AS customers, count(*) FILTER (r = 0) AS bronze, count(*) FILTER (r = 1) AS silver,
       count(*) FILTER (r = 2) AS gold
FROM named WHERE a IS NOT NULL GROUP BY a
