-- uses: mart_responses
SELECT * FROM mart_responses
