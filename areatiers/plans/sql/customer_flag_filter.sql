SELECT * FROM customer_locations WHERE customer_flag = 'True'
