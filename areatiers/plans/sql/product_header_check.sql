WITH h AS (
  SELECT source_file, string_split(header, ',') AS names,
    ['business_id', 'customer_id', 'block_geoid', 'product_model', 'product_max_power',
     'product_min_power', 'product_tier'] AS decl
  FROM product_files
), c AS (
  SELECT source_file,
    list_filter(names, lambda x: NOT list_contains(decl, x)) AS unknown_columns,
    list_filter(decl, lambda x: NOT list_contains(names, x)) AS missing_columns,
    list_filter(names, lambda x: list_contains(decl, x)) <> list_filter(decl, lambda x: list_contains(names, x)) AS reordered
  FROM h
)
SELECT source_file, len(unknown_columns) = 0 AND len(missing_columns) = 0 AND NOT reordered AS header_ok,
  unknown_columns, missing_columns, reordered
FROM c
