-- uses: mart_visits
SELECT visit_id, question_id, answer, completed_at_ts AS completed_at,
       task_id, question_text, question_type, aut_resp_id AS resp_id
FROM app_auto_responses
JOIN mart_visits USING (visit_id)
JOIN app_questions USING (question_id)
WHERE is_active AND NOT regexp_matches(lower(question_text), 'puertas|rack|carriles|gondola')
