SELECT user_id, route_id, store_id
FROM app_routes
WHERE is_active AND user_id IN (SELECT user_id FROM app_users WHERE role = 2)
