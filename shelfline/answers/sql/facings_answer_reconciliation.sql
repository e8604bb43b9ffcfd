-- uses: numeric_answers, mart_products, visit_sightings
SELECT visit_id, question_id, resp_id, fuente, number AS answered, count(inference_id) AS detected,
       number - count(inference_id) AS difference
FROM numeric_answers
JOIN (SELECT DISTINCT question_id, library_object_id FROM mart_products) USING (question_id)
LEFT JOIN visit_sightings USING (visit_id, library_object_id)
WHERE number IS NOT NULL AND library_object_id IS NOT NULL
GROUP BY visit_id, question_id, resp_id, fuente, number
