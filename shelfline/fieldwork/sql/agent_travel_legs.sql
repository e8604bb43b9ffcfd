-- uses: dated_visits, located_stores
SELECT *, CASE WHEN gap_min > 0 THEN distance_m / 1000 / (gap_min / 60) END AS speed_kmh
FROM (
    SELECT visit_id, user_id, lag(visit_id) OVER tour AS previous_visit_id,
           (epoch_us(created_at_ts) - epoch_us(lag(completed_at_ts) OVER tour)) / 6e7 AS gap_min,
           2 * 6371000 * asin(sqrt(
               sin((lat - lag(lat) OVER tour) / 2) ** 2
               + cos(lat) * cos(lag(lat) OVER tour) * sin((lon - lag(lon) OVER tour) / 2) ** 2
           )) AS distance_m
    FROM dated_visits
    LEFT JOIN located_stores USING (store_id)
    WINDOW tour AS (PARTITION BY user_id, visit_date ORDER BY created_at_ts, visit_id)
)
WHERE previous_visit_id IS NOT NULL
