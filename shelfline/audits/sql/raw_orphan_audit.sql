WITH pointers(child_column, id, found) AS (
    SELECT 'app_visits.user_id', user_id, user_id IN (SELECT user_id FROM app_users) FROM app_visits
    UNION ALL SELECT 'app_visits.store_id', store_id,
        store_id IN (SELECT store_id FROM app_stores) FROM app_visits
    UNION ALL SELECT 'app_routes.user_id', user_id,
        user_id IN (SELECT user_id FROM app_users) FROM app_routes
    UNION ALL SELECT 'app_routes.store_id', store_id,
        store_id IN (SELECT store_id FROM app_stores) FROM app_routes
    UNION ALL SELECT 'app_images.visit_id', visit_id,
        visit_id IN (SELECT visit_id FROM app_visits) FROM app_images
    UNION ALL SELECT 'app_images.recognition_id', recognition_id,
        recognition_id IN (SELECT event_id FROM rec_recognitions) FROM app_images
    UNION ALL SELECT 'app_auto_responses.visit_id', visit_id,
        visit_id IN (SELECT visit_id FROM app_visits) FROM app_auto_responses
    UNION ALL SELECT 'app_auto_responses.question_id', question_id,
        question_id IN (SELECT question_id FROM app_questions) FROM app_auto_responses
    UNION ALL SELECT 'app_responses.visit_id', visit_id,
        visit_id IN (SELECT visit_id FROM app_visits) FROM app_responses
    UNION ALL SELECT 'app_responses.question_id', question_id,
        question_id IN (SELECT question_id FROM app_questions) FROM app_responses
    UNION ALL SELECT 'app_product_questions.question_id', question_id,
        question_id IN (SELECT question_id FROM app_questions) FROM app_product_questions
    UNION ALL SELECT 'app_product_questions.prod_id', prod_id,
        prod_id IN (SELECT entry_id FROM catalog_entries WHERE kind = 'product')
        FROM app_product_questions
    UNION ALL SELECT 'app_questions.task_id', task_id,
        task_id IN (SELECT entry_id FROM catalog_entries WHERE kind = 'task') FROM app_questions
    UNION ALL SELECT 'rec_inferences.recognition_id', recognition_id,
        recognition_id IN (SELECT recognition_id FROM rec_recognitions) FROM rec_inferences
    UNION ALL SELECT 'rec_inferences.library_object_id', library_object_id,
        library_object_id IN (SELECT entry_id FROM catalog_entries WHERE kind = 'library_object')
        FROM rec_inferences
)
SELECT child_column, count(*) AS row_count, count(*) - count(id) AS null_rows,
       count(id) FILTER (found IS NOT TRUE) AS orphan_rows,
       count(DISTINCT id) FILTER (found IS NOT TRUE) AS orphan_keys
FROM pointers
GROUP BY ALL
