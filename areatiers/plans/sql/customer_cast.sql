-- Coordinates: text trimmed of spaces and cast to a 32-bit float; text that is not a number is null.
SELECT customer_id,
  TRY_CAST(trim(latitude) AS FLOAT) AS latitude,
  TRY_CAST(trim(longitude) AS FLOAT) AS longitude,
  GEOID
FROM customer_locations
