WITH cust AS (SELECT customer_id, GEOID FROM customer_locations WHERE customer_flag = 'True'),
blocks AS (SELECT GEOID, row_number() OVER () AS k FROM area_baselines WHERE level = 'Blocks'),
states AS (SELECT GEOID, StateName FROM area_baselines WHERE level = 'States'),
block_rows AS (
  SELECT b.GEOID, count(c.customer_id) AS n FROM blocks b LEFT JOIN cust c ON substr(c.GEOID, 1, 15) = b.GEOID
  GROUP BY b.GEOID, b.k
)
SELECT s.GEOID, s.StateName,
  (SELECT count(c.customer_id) FROM cust c WHERE substr(c.GEOID, 1, 2) = s.GEOID) AS state_total,
  CAST(coalesce((SELECT sum(n) FROM block_rows r WHERE substr(r.GEOID, 1, 2) = s.GEOID), 0) AS BIGINT) AS block_total,
  (SELECT count(c.customer_id) FROM cust c WHERE substr(c.GEOID, 1, 2) = s.GEOID)
    - CAST(coalesce((SELECT sum(n) FROM block_rows r WHERE substr(r.GEOID, 1, 2) = s.GEOID), 0) AS BIGINT) AS lost
FROM states s
