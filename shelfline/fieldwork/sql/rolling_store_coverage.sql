-- uses: dated_visits, mart_stores
WITH store_days AS (
    SELECT store_id, cedi,
           unnest((SELECT generate_series(min(visit_date), max(visit_date), INTERVAL 1 DAY)
                   FROM dated_visits))::DATE AS report_date
    FROM mart_stores
), checked AS (
    SELECT *, EXISTS (FROM dated_visits WHERE store_id = store_days.store_id
                      AND visit_date BETWEEN report_date - 27 AND report_date) AS covered
    FROM store_days
)
SELECT cedi, report_date, count(*) AS stores, count(*) FILTER (covered) AS covered_stores,
       avg(covered::INT) AS coverage
FROM checked
GROUP BY ALL
