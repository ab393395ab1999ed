SELECT p.* FROM products p
WHERE p.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM cust c WHERE c.customer_id = p.customer_id)
