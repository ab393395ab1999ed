-- The 13 counts per area of the first {{n}} GEOID characters (null area included).
, area_counts AS (
  SELECT substr(GEOID, 1, {{n}}) AS area,
    count(customer_id) AS TotalCustomers,
    count(CASE WHEN r_all = 0 THEN customer_id END) AS BronzeCustomers,
    count(CASE WHEN r_all = 1 THEN customer_id END) AS SilverCustomers,
    count(CASE WHEN r_all = 2 THEN customer_id END) AS GoldCustomers,
    count(CASE WHEN r_c = 0 THEN customer_id END) AS BronzeCustomersC,
    count(CASE WHEN r_c = 1 THEN customer_id END) AS SilverCustomersC,
    count(CASE WHEN r_c = 2 THEN customer_id END) AS GoldCustomersC,
    count(CASE WHEN r_b = 0 THEN customer_id END) AS BronzeCustomersB,
    count(CASE WHEN r_b = 1 THEN customer_id END) AS SilverCustomersB,
    count(CASE WHEN r_b = 2 THEN customer_id END) AS GoldCustomersB,
    count(CASE WHEN r_a = 0 THEN customer_id END) AS BronzeCustomersA,
    count(CASE WHEN r_a = 1 THEN customer_id END) AS SilverCustomersA,
    count(CASE WHEN r_a = 2 THEN customer_id END) AS GoldCustomersA
  FROM ranked GROUP BY 1
)
