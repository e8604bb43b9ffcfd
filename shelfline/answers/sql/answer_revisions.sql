SELECT visit_id, question_id, count(*) AS versions,
       count(*) FILTER (version > 1 AND value IS DISTINCT FROM earlier) AS changes,
       first(value ORDER BY version) AS first_answer, last(value ORDER BY version) AS last_answer,
       (epoch_us(max(created_at)) - epoch_us(min(created_at))) / 1e6 AS span_s
FROM (
    SELECT *, row_number() OVER typing AS version, lag(value) OVER typing AS earlier
    FROM (SELECT DISTINCT * FROM app_responses)
    WHERE visit_id IS NOT NULL AND question_id IS NOT NULL
    WINDOW typing AS (PARTITION BY visit_id, question_id ORDER BY created_at NULLS FIRST, resp_id)
)
GROUP BY ALL
HAVING count(*) > 1
