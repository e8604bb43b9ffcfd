-- uses: dated_visits, mart_stores
WITH paused AS (
    SELECT *, visit_date - lag(visit_date) OVER (PARTITION BY store_id ORDER BY visit_date) AS pause
    FROM dated_visits
)
SELECT store_id, count(DISTINCT visit_date) AS visit_days, max(visit_date) AS last_visit_date,
       last(user_id ORDER BY created_at_ts, visit_id) AS last_user_id,
       ((SELECT max(visit_date) FROM dated_visits) - max(visit_date))::INT AS days_since,
       nullif(max(pause), 0)::INT AS longest_gap_days
FROM mart_stores
LEFT JOIN paused USING (store_id)
GROUP BY store_id
