-- uses: mart_visits, mart_responses, shelf_facts, mart_stores, mart_users, mart_questions
WITH mentions(dimension, member_id, label, origin) AS (
    SELECT 'store', store_id, client_name, 'list' FROM mart_stores
    UNION ALL SELECT 'agent', user_id, fullname, 'list' FROM mart_users
    UNION ALL SELECT 'question', question_id, question_text, 'list' FROM mart_questions
    UNION ALL SELECT 'object', entry_id, name, 'list' FROM catalog_entries WHERE kind = 'library_object'
    UNION ALL SELECT unnest(['store', 'agent', 'question', 'object']), NULL, NULL, 'default'
    UNION ALL SELECT unnest(['store', 'agent']), unnest([store_id, user_id]), NULL, 'visit'
              FROM mart_visits
    UNION ALL SELECT unnest(['store', 'agent', 'question']),
                     unnest([store_id, user_id, question_id]), NULL, 'answer'
              FROM mart_responses
    UNION ALL SELECT unnest(['store', 'agent', 'object']),
                     unnest([store_id, user_id, library_object_id]), NULL, 'facing'
              FROM shelf_facts
)
SELECT dimension, member_id, coalesce(member_id, -7777777777777777777) AS member_key,
       CASE WHEN member_id IS NULL THEN 'unknown' WHEN bool_or(origin = 'list') THEN 'listed'
            ELSE 'inferred' END AS status,
       max(label) AS label, count(*) FILTER (origin = 'visit') AS visits,
       count(*) FILTER (origin = 'answer') AS answers, count(*) FILTER (origin = 'facing') AS facings
FROM mentions
GROUP BY dimension, member_id
