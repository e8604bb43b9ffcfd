-- uses: mart_visits
SELECT * FROM mart_visits
