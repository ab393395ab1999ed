SELECT business_id, strftime(received_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
  count(*) AS "rows",
  count(CASE WHEN epoch_us(received_at) - epoch_us(reported_at) > {{days}} * 86400000000 THEN 1 END) AS late,
  CAST(floor(max(epoch_us(received_at) - epoch_us(reported_at)) / 3600000000) AS BIGINT) AS max_lag_hours
FROM products GROUP BY 1, 2
