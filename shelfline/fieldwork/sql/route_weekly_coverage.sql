-- uses: dated_visits, mart_routes
WITH calls AS (
    SELECT DISTINCT user_id, store_id, date_trunc('week', visit_date)::DATE AS week_start,
           EXISTS (FROM mart_routes WHERE user_id = v.user_id AND store_id = v.store_id) AS planned
    FROM dated_visits v
    WHERE store_id IS NOT NULL
), agents AS (
    SELECT user_id FROM calls UNION SELECT user_id FROM mart_routes WHERE store_id IS NOT NULL
), grid AS (
    SELECT user_id, unnest((SELECT list(DISTINCT week_start) FROM calls)) AS week_start,
           (SELECT count(DISTINCT store_id) FROM mart_routes WHERE user_id = agents.user_id)
               AS planned_stores
    FROM agents
)
SELECT user_id, week_start, planned_stores, count(*) FILTER (planned) AS visited_stores,
       count(*) FILTER (NOT planned) AS off_route_stores,
       visited_stores / nullif(planned_stores, 0) AS coverage
FROM grid
LEFT JOIN calls USING (user_id, week_start)
GROUP BY user_id, week_start, planned_stores
