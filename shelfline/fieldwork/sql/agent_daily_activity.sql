-- uses: dated_visits
SELECT user_id, visit_date, count(*) AS visits,
       count(*) FILTER (visit_completed) AS completed_visits, count(DISTINCT store_id) AS stores,
       min(created_at_ts) AS first_start, max(completed_at_ts) AS last_end,
       coalesce(sum(duration_min) FILTER (duration_min > 0), 0) AS total_min,
       quantile_disc(duration_min, 0.5) FILTER (duration_min > 0) AS median_min
FROM dated_visits
GROUP BY ALL
