-- uses: dated_visits, mart_stores
SELECT cedi, date_trunc('hour', created_at_ts) AS hour_start, count(*) AS visits,
       count(*) FILTER (visit_completed) AS completed_visits,
       avg(duration_min) FILTER (duration_min > 0) AS mean_duration_min
FROM dated_visits
LEFT JOIN mart_stores USING (store_id)
GROUP BY ALL
