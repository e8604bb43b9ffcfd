SELECT visit_id, question_id, created_at, value, task_id, question_text, question_type, resp_id
FROM app_responses
JOIN app_questions USING (question_id)
QUALIFY row_number() OVER (
    PARTITION BY visit_id, question_id ORDER BY created_at DESC NULLS LAST, resp_id DESC) = 1
