SELECT customer_id, count(*) AS "rows", count(DISTINCT GEOID) AS geoids, max(updated_at) AS last_updated
FROM cust WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) >= 2
