-- Customers only in one version, or with other area codes in the current one.
WITH before AS (
  SELECT customer_id, coalesce(list(DISTINCT GEOID ORDER BY GEOID) FILTER (GEOID IS NOT NULL), []) AS geoids
  FROM customer_locations_previous WHERE customer_flag = 'True' AND customer_id IS NOT NULL GROUP BY 1
), after AS (
  SELECT customer_id, coalesce(list(DISTINCT GEOID ORDER BY GEOID) FILTER (GEOID IS NOT NULL), []) AS geoids
  FROM customer_locations WHERE customer_flag = 'True' AND customer_id IS NOT NULL GROUP BY 1
)
SELECT customer_id,
  CASE WHEN b.geoids IS NULL THEN 'added' WHEN a.geoids IS NULL THEN 'dropped' ELSE 'moved' END AS change,
  b.geoids AS previous_geoids, a.geoids AS current_geoids
FROM before b FULL JOIN after a USING (customer_id)
WHERE b.geoids IS DISTINCT FROM a.geoids
