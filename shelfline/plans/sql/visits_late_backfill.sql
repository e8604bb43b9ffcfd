-- uses: mart_visits
SELECT created_at_ts::DATE AS visit_date,
       count(*) FILTER (received_at < TIMESTAMP '2025-04-01') AS rows_before, count(*) AS rows_after,
       CASE WHEN rows_before = 0 THEN 'new'
            WHEN rows_before < rows_after THEN 'backfilled'
            ELSE 'untouched' END AS status
FROM mart_visits
JOIN app_visits USING (visit_id)
GROUP BY visit_date
