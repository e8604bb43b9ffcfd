-- uses: mart_recognitions
SELECT * FROM mart_recognitions
