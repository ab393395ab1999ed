SELECT *, list_filter([
    CASE WHEN customer_id IS NULL OR customer_id = '' OR regexp_matches(customer_id, '^\s|\s$') THEN 'customer_id' END,
    CASE WHEN NOT coalesce(regexp_full_match(GEOID, '[0-9]{15}'), false) THEN 'GEOID' END,
    CASE WHEN NOT coalesce(regexp_full_match(latitude, '-?[0-9]+(\.[0-9]+)?')
                           AND abs(TRY_CAST(latitude AS DOUBLE)) <= 90, false)
           OR NOT coalesce(regexp_full_match(longitude, '-?[0-9]+(\.[0-9]+)?')
                           AND abs(TRY_CAST(longitude AS DOUBLE)) <= 180, false) THEN 'coordinates' END,
    CASE WHEN customer_flag IS NULL OR customer_flag NOT IN ('True', 'False') THEN 'flag' END
  ], lambda x: x IS NOT NULL) AS reasons
FROM customer_locations
