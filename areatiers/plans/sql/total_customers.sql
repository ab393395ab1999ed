SELECT substr(GEOID, 1, {{n}}) AS area, count(customer_id) AS TotalCustomers
FROM customer_locations WHERE customer_flag = 'True'
GROUP BY 1
