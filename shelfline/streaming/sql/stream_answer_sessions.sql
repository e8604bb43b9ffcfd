-- uses: mart_visits
WITH marked AS (
    SELECT user_id, visit_id, created_at,
           created_at - INTERVAL 30 MINUTE
               > lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) AS after_pause
    FROM (SELECT DISTINCT * FROM app_responses WHERE created_at IS NOT NULL)
    JOIN mart_visits USING (visit_id)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY created_at) AS pauses
    FROM marked
)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end,
       count(*) AS answers, count(DISTINCT visit_id) AS visits
FROM numbered
GROUP BY user_id, pauses
