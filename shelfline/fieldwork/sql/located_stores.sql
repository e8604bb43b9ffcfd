-- uses: mart_stores
SELECT store_id, client_name, radians(latitude) AS lat, radians(longitude) AS lon
FROM mart_stores
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
