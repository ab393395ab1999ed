-- Customers of tier rank {{rank}} in scope column r_{{scope}} per area.
SELECT substr(GEOID, 1, {{n}}) AS area, count(customer_id) AS customers
FROM ranked WHERE r_{{scope}} = {{rank}}
GROUP BY 1
