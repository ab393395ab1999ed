-- Customers without an area code, with the code of the nearest customer who has one.
WITH rows_ AS (
    SELECT *, trim(latitude, ' ') AS lat_text, trim(longitude, ' ') AS lon_text
    FROM customer_locations WHERE customer_flag = 'True'
), numbers AS (
    SELECT *, CASE WHEN regexp_full_match(lat_text, '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(lon_text, '-?[0-9]+(\.[0-9]+)?')
                   THEN [CAST(lat_text AS DOUBLE), CAST(lon_text AS DOUBLE)] END AS place
    FROM rows_
), placed AS (
    SELECT customer_id, latitude, longitude, GEOID, row_number() OVER () AS n,
           CASE WHEN place[1] <> 0 AND place[2] <> 0 AND abs(place[1]) <= 90 AND abs(place[2]) <= 180 THEN place END AS place
    FROM numbers
), known AS (
    SELECT place, min(GEOID) AS GEOID FROM placed
    WHERE place IS NOT NULL AND regexp_full_match(GEOID, '[0-9]{15}') GROUP BY place
), distances AS (
    SELECT n, k.GEOID, 2 * 6371 * asin(least(1, sqrt(
        sin(radians(p.place[1] - k.place[1]) / 2) ^ 2
        + cos(radians(p.place[1])) * cos(radians(k.place[1])) * sin(radians(p.place[2] - k.place[2]) / 2) ^ 2))) AS km
    FROM placed p, known k WHERE coalesce(p.GEOID, '') = '' AND p.place IS NOT NULL
), best AS (
    SELECT n, min((round(km, 9), GEOID, km)) AS b FROM distances GROUP BY n
)
SELECT customer_id, latitude, longitude, b[2] AS nearest_geoid, b[3] AS distance_km
FROM placed LEFT JOIN best USING (n) WHERE coalesce(GEOID, '') = ''
