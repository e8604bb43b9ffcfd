-- uses: eligible_auto_answers, latest_user_answers, mart_visits
SELECT visit_id, user_id, store_id, coalesce(auto.resp_id, typed.resp_id) AS resp_id,
       asked.task_id, task.name AS task_name, question_id, asked.question_type, asked.question_text,
       if(created_at IS NULL AND asked.question_type = 'Number', answer, value) AS ultima_respuesta,
       if(created_at IS NULL AND asked.question_type = 'Number', 'auto', 'user') AS fuente,
       greatest(completed_at, created_at) AS fecha_respuesta
FROM (SELECT DISTINCT * FROM eligible_auto_answers) auto
FULL JOIN latest_user_answers typed USING (visit_id, question_id)
JOIN mart_visits USING (visit_id)
JOIN app_questions asked USING (question_id)
JOIN catalog_entries task ON task.kind = 'task' AND task.entry_id = asked.task_id
