-- uses: mart_stores, located_stores
WITH middles AS (
    SELECT cedi, quantile_disc(lat, 0.5) AS middle_lat, quantile_disc(lon, 0.5) AS middle_lon
    FROM mart_stores
    JOIN located_stores USING (store_id)
    GROUP BY cedi
), readings AS (
    SELECT store_id, swapped,
           2 * 6371 * asin(sqrt(
               sin((radians(north) - middle_lat) / 2) ** 2
               + cos(radians(north)) * cos(middle_lat) * sin((radians(east) - middle_lon) / 2) ** 2
           )) AS km
    FROM (
        SELECT store_id, cedi, false AS swapped, latitude AS north, longitude AS east
        FROM mart_stores
        UNION ALL
        SELECT store_id, cedi, true, longitude, latitude FROM mart_stores
    )
    LEFT JOIN middles USING (cedi)
    WHERE abs(north) <= 90 AND abs(east) <= 180 AND NOT (north = 0 AND east = 0)
), plausible AS (
    SELECT store_id, swapped FROM readings WHERE coalesce(km <= 200, true)
)
SELECT store_id, cedi, latitude, longitude,
       CASE WHEN store_id IN (SELECT store_id FROM plausible) THEN 'swapped'
            WHEN km IS NULL THEN 'unlocated'
            ELSE 'out_of_range' END AS fault,
       km AS distance_km
FROM mart_stores
LEFT JOIN (SELECT * FROM readings WHERE NOT swapped) USING (store_id)
WHERE store_id NOT IN (SELECT store_id FROM plausible WHERE NOT swapped)
