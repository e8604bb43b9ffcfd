-- uses: mart_responses
WITH answers AS (
    SELECT *, trim(ultima_respuesta, ' ') <> ''
              AND question_id IN (SELECT question_id FROM app_questions WHERE is_active) AS given,
           (SELECT count(*) FROM app_questions WHERE is_active AND task_id = answer.task_id)
               AS active_questions
    FROM mart_responses answer
)
SELECT visit_id, task_id, active_questions,
       count(DISTINCT question_id) FILTER (given) AS answered_questions,
       count(DISTINCT question_id) FILTER (given AND fuente = 'auto') AS auto_questions,
       answered_questions / nullif(active_questions, 0) AS completion
FROM answers
GROUP BY visit_id, task_id, active_questions
