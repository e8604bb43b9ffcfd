-- uses: mart_responses
SELECT store_id, question_id, visit_id, ultima_respuesta, fuente, fecha_respuesta,
       count(DISTINCT visit_id) OVER (PARTITION BY store_id, question_id) AS answered_visits
FROM mart_responses
WHERE store_id IS NOT NULL AND ultima_respuesta IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY store_id, question_id
    ORDER BY fecha_respuesta DESC NULLS LAST, visit_id DESC, resp_id DESC) = 1
