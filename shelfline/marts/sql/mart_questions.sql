SELECT question_id, question_text, question_category, task.name AS task_name, question_level,
       CASE WHEN contains(lower(question_text), 'familiar') THEN 'Familiares'
            WHEN contains(lower(question_text), 'personal') THEN 'Personales' END AS presentation
FROM app_questions
LEFT JOIN catalog_entries task ON task.kind = 'task' AND task.entry_id = task_id
WHERE is_active
