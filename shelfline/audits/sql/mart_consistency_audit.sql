-- uses: mart_users, mart_visits, mart_stores, mart_routes
-- uses: mart_images, mart_recognitions, mart_responses
SELECT 'visit_user_missing' AS rule_name, count(*) AS checked_rows,
       count(*) - count(*) FILTER (user_id IN (SELECT user_id FROM mart_users)) AS failed_rows
FROM mart_visits
UNION ALL
SELECT 'visit_store_missing', count(*),
       count(*) - count(*) FILTER (store_id IN (SELECT store_id FROM mart_stores))
FROM mart_visits
UNION ALL
SELECT 'visit_negative_duration', count(*), count(*) FILTER (duration_min < 0) FROM mart_visits
UNION ALL
SELECT 'route_store_missing', count(*),
       count(*) - count(*) FILTER (store_id IN (SELECT store_id FROM mart_stores))
FROM mart_routes
UNION ALL
SELECT 'image_without_detections', count(*),
       count(*) - count(*) FILTER (event_id IN (SELECT event_id FROM mart_recognitions))
FROM mart_images
UNION ALL
SELECT 'detection_without_image', count(*),
       count(*) - count(*) FILTER (event_id IN (SELECT event_id FROM mart_images))
FROM mart_recognitions
UNION ALL
SELECT 'response_null', count(*), count(*) - count(ultima_respuesta) FROM mart_responses
UNION ALL
SELECT 'response_repeated', count(*), count(*) FILTER (answers > 1)
FROM (SELECT count(*) OVER (PARTITION BY visit_id, question_id) AS answers FROM mart_responses)
