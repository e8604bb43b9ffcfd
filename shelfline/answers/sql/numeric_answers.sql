-- uses: mart_responses
SELECT *, CASE WHEN trim(ultima_respuesta, ' ') SIMILAR TO '[0-9]{1,9}'
               THEN TRY_CAST(ultima_respuesta AS BIGINT) END AS number
FROM mart_responses
WHERE question_type = 'Number' AND ultima_respuesta IS NOT NULL
