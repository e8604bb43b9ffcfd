-- uses: dated_visits, overlapping_visits, agent_travel_legs
WITH repeats AS (
    SELECT visit_id
    FROM app_images
    JOIN dated_visits USING (visit_id)
    WHERE is_active AND original_url <> '' AND split_part(original_url, '/', -1) <> 'pendiente.jpg'
    QUALIFY rank() OVER (PARTITION BY original_url ORDER BY created_at_ts, visit_id) > 1
), signs AS (
    SELECT user_id, date_trunc('month', visit_date)::DATE AS month_start,
           duration_min < 2 AS is_short,
           visit_id IN (SELECT unnest([visit_a, visit_b]) FROM overlapping_visits) AS is_double,
           visit_id IN (SELECT visit_id FROM agent_travel_legs WHERE speed_kmh > 120) AS is_fast,
           visit_id IN (SELECT visit_id FROM repeats) AS is_repeat
    FROM dated_visits
)
SELECT user_id, month_start, count(*) AS visits, count(*) FILTER (is_short) AS too_short,
       count(*) FILTER (is_double) AS overlapping, count(*) FILTER (is_fast) AS too_fast,
       count(*) FILTER (is_repeat) AS reused_photo,
       count(*) FILTER (is_short OR is_double OR is_fast OR is_repeat) AS doubtful_visits,
       doubtful_visits / visits AS doubtful_share
FROM signs
GROUP BY user_id, month_start
