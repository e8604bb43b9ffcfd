SELECT user_id, identification,
       array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(fullname), ' ')], ' ') AS fullname
FROM app_users
WHERE role = 2 AND is_active
