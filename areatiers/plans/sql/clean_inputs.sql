-- The report over repaired inputs: keys without outer spaces, leading zeros restored, one
-- current row for each customer, and no repeated base rows.
WITH keyed AS (
  SELECT * REPLACE (trim(customer_id, ' ') AS customer_id,
                    CASE WHEN regexp_full_match(trim(GEOID, ' '), '[0-9]{14}') THEN '0' ELSE '' END || trim(GEOID, ' ') AS GEOID)
  FROM main.customer_locations
), customer_locations AS (
  SELECT * FROM keyed WHERE customer_id <> '' AND regexp_full_match(GEOID, '[0-9]{15}')
  QUALIFY row_number() OVER (PARTITION BY customer_id
                             ORDER BY updated_at DESC NULLS LAST, GEOID DESC, customer_flag DESC NULLS LAST) = 1
), products AS (
  SELECT * REPLACE (trim(customer_id, ' ') AS customer_id) FROM main.products
), area_baselines AS (
  SELECT DISTINCT * FROM main.area_baselines
)
SELECT * FROM ({{report}})
