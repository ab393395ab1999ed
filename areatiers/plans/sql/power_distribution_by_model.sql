SELECT product_model,
  CASE WHEN product_max_power IS NULL THEN 'null' WHEN product_max_power < 0 THEN 'negative'
       WHEN product_max_power < 100 THEN '0-99' WHEN product_max_power < 1000 THEN '100-999'
       ELSE '1000 and over' END AS bucket,
  count(*) AS "rows",
  count(CASE WHEN product_max_power IN (100, 1000) THEN 1 END) AS at_threshold
FROM products GROUP BY 1, 2
