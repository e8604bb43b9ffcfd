-- uses: mart_images, mart_visits
WITH uploads AS (
    SELECT * FROM mart_images
    QUALIFY row_number() OVER (PARTITION BY visit_id, event_id ORDER BY img_id) = 1
), first_runs AS (
    SELECT event_id, min(recognition_id) AS recognition_id FROM rec_recognitions GROUP BY ALL
)
SELECT visit_id, inference_id, img_id, store_id, user_id, created_at_ts,
       created_at_ts::DATE AS visit_date, date_trunc('month', created_at_ts)::DATE AS month_start,
       scene_category, recognition_id, library_object_id, score
FROM uploads
JOIN first_runs USING (event_id)
JOIN mart_visits USING (visit_id)
JOIN rec_inferences USING (recognition_id)
