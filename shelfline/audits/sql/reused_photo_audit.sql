-- uses: mart_visits
SELECT original_url, count(DISTINCT img_id) AS images, count(DISTINCT visit_id) AS visits,
       count(DISTINCT store_id) AS stores, count(DISTINCT user_id) AS agents,
       min(created_at_ts) AS first_visit_at, max(created_at_ts) AS last_visit_at
FROM app_images
JOIN mart_visits USING (visit_id)
WHERE is_active AND original_url <> ''
GROUP BY ALL
HAVING visits > 1
