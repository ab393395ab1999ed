-- Counts per distinct base area with products received by {{first}} and by {{second}}.
WITH cust AS (SELECT customer_id, GEOID FROM customer_locations WHERE customer_flag = 'True'),
scopes AS (SELECT * FROM (VALUES ('All', NULL), ('C', 4), ('B', 2), ('A', 1)) t(scope, code)),
cutoffs AS (SELECT * FROM (VALUES ('t1', TIMESTAMPTZ '{{first}}+00'), ('t2', TIMESTAMPTZ '{{second}}+00')) t(cut, cutoff_at)),
ranked AS (
  SELECT c.customer_id, c.GEOID, s.scope, k.cut,
    CASE WHEN EXISTS (SELECT 1 FROM products p WHERE p.customer_id = c.customer_id AND p.received_at <= k.cutoff_at
                      AND (s.code IS NULL OR p.product_model = s.code) AND p.product_tier = 1
                      AND p.product_max_power >= 1000 AND p.product_min_power >= 200) THEN 2
         WHEN EXISTS (SELECT 1 FROM products p WHERE p.customer_id = c.customer_id AND p.received_at <= k.cutoff_at
                      AND (s.code IS NULL OR p.product_model = s.code) AND p.product_tier = 1
                      AND p.product_max_power >= 100 AND p.product_min_power >= 50) THEN 1 ELSE 0 END AS r
  FROM cust c CROSS JOIN scopes s CROSS JOIN cutoffs k
), areas AS (SELECT DISTINCT GEOID FROM area_baselines WHERE level = '{{level}}'),
d AS (
  SELECT a.GEOID, r.scope,
    count(CASE WHEN r.cut = 't2' AND r.r = 0 THEN r.customer_id END) - count(CASE WHEN r.cut = 't1' AND r.r = 0 THEN r.customer_id END) AS d0,
    count(CASE WHEN r.cut = 't2' AND r.r = 1 THEN r.customer_id END) - count(CASE WHEN r.cut = 't1' AND r.r = 1 THEN r.customer_id END) AS d1,
    count(CASE WHEN r.cut = 't2' AND r.r = 2 THEN r.customer_id END) - count(CASE WHEN r.cut = 't1' AND r.r = 2 THEN r.customer_id END) AS d2
  FROM areas a LEFT JOIN ranked r ON substr(r.GEOID, 1, {{n}}) = a.GEOID
  GROUP BY 1, 2
)
SELECT a.GEOID, CAST(0 AS BIGINT) AS TotalCustomers,
  CAST(coalesce(max(CASE WHEN scope = 'All' THEN d0 END), 0) AS BIGINT) AS BronzeCustomers,
  CAST(coalesce(max(CASE WHEN scope = 'All' THEN d1 END), 0) AS BIGINT) AS SilverCustomers,
  CAST(coalesce(max(CASE WHEN scope = 'All' THEN d2 END), 0) AS BIGINT) AS GoldCustomers,
  CAST(coalesce(max(CASE WHEN scope = 'C' THEN d0 END), 0) AS BIGINT) AS BronzeCustomersC,
  CAST(coalesce(max(CASE WHEN scope = 'C' THEN d1 END), 0) AS BIGINT) AS SilverCustomersC,
  CAST(coalesce(max(CASE WHEN scope = 'C' THEN d2 END), 0) AS BIGINT) AS GoldCustomersC,
  CAST(coalesce(max(CASE WHEN scope = 'B' THEN d0 END), 0) AS BIGINT) AS BronzeCustomersB,
  CAST(coalesce(max(CASE WHEN scope = 'B' THEN d1 END), 0) AS BIGINT) AS SilverCustomersB,
  CAST(coalesce(max(CASE WHEN scope = 'B' THEN d2 END), 0) AS BIGINT) AS GoldCustomersB,
  CAST(coalesce(max(CASE WHEN scope = 'A' THEN d0 END), 0) AS BIGINT) AS BronzeCustomersA,
  CAST(coalesce(max(CASE WHEN scope = 'A' THEN d1 END), 0) AS BIGINT) AS SilverCustomersA,
  CAST(coalesce(max(CASE WHEN scope = 'A' THEN d2 END), 0) AS BIGINT) AS GoldCustomersA
FROM areas a LEFT JOIN d ON d.GEOID = a.GEOID
GROUP BY a.GEOID
