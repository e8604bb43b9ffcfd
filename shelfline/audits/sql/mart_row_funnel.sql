-- uses: mart_visits
WITH images AS (
    SELECT original_url,
           CASE WHEN is_active IS NOT TRUE THEN 'inactive'
                WHEN user_id IS NULL THEN 'visit_dropped' END AS dropped
    FROM app_images LEFT JOIN mart_visits USING (visit_id)
), outcomes(table_name, outcome) AS (
    SELECT 'app_visits',
           CASE WHEN is_active IS NOT TRUE THEN 'inactive'
                WHEN user_id IN (SELECT user_id FROM app_users WHERE role = 2) THEN 'kept'
                ELSE 'not_agent' END
    FROM app_visits
    UNION ALL
    SELECT 'app_images', coalesce(
        dropped, if(row_number() OVER (PARTITION BY dropped, original_url) = 1, 'kept', 'repeated_url'))
    FROM images
    UNION ALL
    SELECT 'app_auto_responses',
           CASE WHEN asked.question_id IS NULL THEN 'unknown_question'
                WHEN regexp_matches(lower(question_text), 'puertas|rack|carriles|gondola')
                     IS NOT FALSE THEN 'excluded_text'
                WHEN is_active IS NOT TRUE THEN 'inactive_question'
                WHEN user_id IS NULL THEN 'visit_dropped'
                ELSE 'kept' END
    FROM app_auto_responses auto
    LEFT JOIN app_questions asked ON asked.question_id = auto.question_id
    LEFT JOIN mart_visits USING (visit_id)
)
SELECT table_name, outcome, count(*) AS row_count FROM outcomes GROUP BY ALL
