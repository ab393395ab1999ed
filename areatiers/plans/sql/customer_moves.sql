WITH ordered AS (
  SELECT customer_id, GEOID,
    row_number() OVER (PARTITION BY customer_id ORDER BY updated_at ASC, GEOID DESC NULLS LAST) AS first_k,
    row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, GEOID DESC NULLS LAST) AS last_k
  FROM customer_locations WHERE customer_id IS NOT NULL
), agg AS (
  SELECT customer_id, count(DISTINCT GEOID) AS g,
    max(CASE WHEN first_k = 1 THEN GEOID END) AS first_geoid,
    max(CASE WHEN last_k = 1 THEN GEOID END) AS latest_geoid
  FROM ordered GROUP BY 1
)
SELECT customer_id, first_geoid, latest_geoid, CAST(g - 1 AS BIGINT) AS moves,
  substr(first_geoid, 1, 2) <> substr(latest_geoid, 1, 2) AS state_changed
FROM agg WHERE g >= 2
