SELECT * FROM products WHERE starts_with(block_geoid, '{{state}}')
