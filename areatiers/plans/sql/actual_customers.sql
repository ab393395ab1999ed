-- Actual customer rows, all columns.
WITH cust AS (SELECT * FROM customer_locations WHERE customer_flag = 'True')
