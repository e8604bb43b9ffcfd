-- uses: mart_visits, mart_routes, mart_images, visit_sightings, mart_responses
SELECT visit_id, user_id, store_id, duration_min,
       EXISTS (FROM mart_routes WHERE user_id = v.user_id AND store_id = v.store_id) AS on_route,
       (SELECT count(*) FROM mart_images WHERE visit_id = v.visit_id) AS images,
       (SELECT count(*) FROM mart_images WHERE visit_id = v.visit_id AND is_approved)
           AS approved_images,
       (SELECT count(*) FROM visit_sightings WHERE visit_id = v.visit_id) AS detections,
       (SELECT count(DISTINCT question_id) FROM mart_responses
        WHERE visit_id = v.visit_id AND trim(ultima_respuesta, ' ') <> '') AS answered_questions
FROM mart_visits v
