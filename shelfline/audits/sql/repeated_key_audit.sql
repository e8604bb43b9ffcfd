WITH checks(check_name) AS (
    VALUES ('library_name'), ('product_question'), ('recognition_event'), ('image_url'),
           ('auto_answer'), ('user_answer')
), keyed(check_name, key) AS (
    SELECT 'library_name', name FROM catalog_entries WHERE kind = 'library_object'
    UNION ALL SELECT 'product_question', prod_id || '/' || question_id FROM app_product_questions
    UNION ALL SELECT 'recognition_event', event_id::VARCHAR FROM rec_recognitions
    UNION ALL SELECT 'image_url', original_url FROM app_images
    UNION ALL SELECT 'auto_answer', visit_id || '/' || question_id FROM app_auto_responses
    UNION ALL SELECT 'user_answer', visit_id || '/' || question_id FROM app_responses
), sized AS (
    SELECT check_name, count(*) AS size FROM keyed WHERE key IS NOT NULL GROUP BY check_name, key
)
SELECT check_name, count(size) AS key_count, count(*) FILTER (size > 1) AS repeated_keys,
       coalesce(sum(size) - count(size), 0)::BIGINT AS surplus_rows,
       coalesce(max(size), 0) AS max_rows
FROM checks
LEFT JOIN sized USING (check_name)
GROUP BY ALL
