-- Each customer's ranks after every arrival of a qualifying offer, joined to periods without change.
WITH offers AS (
  SELECT customer_id, received_at, product_model, CASE WHEN product_max_power >= 1000 AND product_min_power >= 200 THEN 2 ELSE 1 END AS r
  FROM products WHERE product_tier = 1 AND product_max_power >= 100 AND product_min_power >= 50
), customers AS (
  SELECT DISTINCT customer_id FROM customer_locations WHERE customer_flag = 'True' AND customer_id IS NOT NULL
), moments AS (
  SELECT customer_id, NULL AS since, 0 AS rank_all, 0 AS rank_c, 0 AS rank_b, 0 AS rank_a FROM customers
  UNION ALL
  SELECT m.customer_id, m.received_at, max(r), coalesce(max(r) FILTER (product_model = 4), 0),
    coalesce(max(r) FILTER (product_model = 2), 0), coalesce(max(r) FILTER (product_model = 1), 0)
  FROM (SELECT DISTINCT customer_id, received_at FROM offers JOIN customers USING (customer_id)) m
  JOIN offers o ON o.customer_id = m.customer_id AND o.received_at <= m.received_at
  GROUP BY ALL
), changes AS (
  SELECT * FROM moments
  QUALIFY since IS NULL OR (rank_all, rank_c, rank_b, rank_a)
    <> lag((rank_all, rank_c, rank_b, rank_a)) OVER (PARTITION BY customer_id ORDER BY since NULLS FIRST)
)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS period, since AS valid_from, lead(since) OVER w AS valid_to,
  rank_all, rank_c, rank_b, rank_a
FROM changes WINDOW w AS (PARTITION BY customer_id ORDER BY since NULLS FIRST)
