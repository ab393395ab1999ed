SELECT DISTINCT customer_id, r_all AS rank_all, r_c AS rank_c, r_b AS rank_b, r_a AS rank_a
FROM ranked WHERE customer_id IS NOT NULL
