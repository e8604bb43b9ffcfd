-- uses: mart_visits
SELECT *, created_at_ts::DATE AS visit_date FROM mart_visits WHERE created_at_ts IS NOT NULL
