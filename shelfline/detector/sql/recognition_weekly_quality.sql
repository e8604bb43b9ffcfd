-- uses: mart_images, mart_visits
SELECT date_trunc('week', created_at_ts)::DATE AS week_start,
       nullif(trim(scene_category, ' '), '') AS scene_category,
       count(*) AS images, count(labeled_url) AS labeled,
       count(*) FILTER (is_approved) AS approved, count(*) FILTER (NOT is_approved) AS rejected,
       avg(is_approved::INT) AS approval_rate
FROM mart_images
JOIN mart_visits USING (visit_id)
GROUP BY 1, 2
