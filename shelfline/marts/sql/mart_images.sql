-- uses: mart_visits
SELECT img_id, visit_id, original_url, subscene_type,
       split("schema", ',')[1] AS scene_level, split("schema", ',')[2] AS scene_category,
       image.recognition_id AS event_id, labeled_image_path AS labeled_url, is_approved
FROM app_images image
LEFT JOIN rec_recognitions run ON run.event_id = image.recognition_id
WHERE is_active AND visit_id IN (SELECT visit_id FROM mart_visits)
QUALIFY row_number() OVER (PARTITION BY original_url ORDER BY img_id, run.recognition_id) = 1
