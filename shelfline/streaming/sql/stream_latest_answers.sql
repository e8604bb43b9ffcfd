SELECT visit_id, question_id, resp_id, created_at, value
FROM app_responses
WHERE visit_id IS NOT NULL AND question_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY visit_id, question_id ORDER BY created_at DESC NULLS LAST, resp_id DESC) = 1
