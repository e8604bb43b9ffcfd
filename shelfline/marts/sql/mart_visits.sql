SELECT visit_id, store_id, user_id,
       created_at - INTERVAL 6 HOUR AS created_at_ts,
       completed_at - INTERVAL 6 HOUR AS completed_at_ts,
       epoch(date_trunc('second', completed_at) - date_trunc('second', created_at)) / 60
           AS duration_min,
       visit_completed
FROM app_visits
WHERE is_active AND user_id IN (SELECT user_id FROM app_users WHERE role = 2)
