-- uses: mart_visits, mart_stores
SELECT (3 - bit_count(grouping(commercial_management, sales_management, cedi)))::INT AS depth,
       commercial_management, sales_management, cedi, count(DISTINCT store_id) AS stores,
       count(DISTINCT store_id) FILTER (visit_id IS NOT NULL) AS visited_stores,
       count(visit_id) AS visits, count(DISTINCT user_id) AS agents,
       avg(duration_min) FILTER (duration_min > 0) AS mean_duration_min
FROM mart_stores
LEFT JOIN mart_visits USING (store_id)
GROUP BY ROLLUP (commercial_management, sales_management, cedi)
