-- uses: mart_visits, latest_user_answers
WITH trimmed AS (
    SELECT question_id, lower(trim(answer, ' ')) AS computed, lower(trim(value, ' ')) AS typed
    FROM app_auto_responses
    JOIN latest_user_answers USING (visit_id, question_id)
    SEMI JOIN mart_visits USING (visit_id)
    QUALIFY row_number() OVER (PARTITION BY visit_id, question_id ORDER BY aut_resp_id DESC) = 1
), compared AS (
    SELECT *, CASE WHEN computed SIMILAR TO '[0-9]{1,9}' AND typed SIMILAR TO '[0-9]{1,9}'
                   THEN TRY_CAST(computed AS BIGINT) - TRY_CAST(typed AS BIGINT) END AS difference
    FROM trimmed
    WHERE computed IS NOT NULL AND typed IS NOT NULL
)
SELECT question_id, count(*) AS pairs,
       count(*) FILTER (computed = typed OR difference = 0) / count(*) AS agreement,
       count(difference) AS numeric_pairs, avg(difference) AS mean_error,
       avg(abs(difference)) AS mean_abs_error
FROM compared
GROUP BY ALL
