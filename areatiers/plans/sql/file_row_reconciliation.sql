WITH landed AS (SELECT source_file, count(*) AS n FROM products GROUP BY 1),
names AS (SELECT source_file FROM product_files UNION SELECT source_file FROM landed)
SELECT s.source_file, f.declared_rows, CAST(coalesce(l.n, 0) AS BIGINT) AS landed_rows,
  f.source_file IS NOT NULL AS in_manifest,
  f.declared_rows = coalesce(l.n, 0) AS matches
FROM names s LEFT JOIN product_files f ON f.source_file = s.source_file
LEFT JOIN landed l ON l.source_file = s.source_file
