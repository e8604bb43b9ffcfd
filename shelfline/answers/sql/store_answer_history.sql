-- uses: mart_responses
WITH marked AS (
    SELECT *, row_number() OVER timeline AS turn,
           ultima_respuesta IS DISTINCT FROM lag(ultima_respuesta) OVER timeline AS changed
    FROM mart_responses
    WHERE store_id IS NOT NULL AND ultima_respuesta IS NOT NULL AND fecha_respuesta IS NOT NULL
    WINDOW timeline AS (PARTITION BY store_id, question_id ORDER BY fecha_respuesta, visit_id, resp_id)
), numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY store_id, question_id ORDER BY turn)::INT AS version
    FROM marked
)
SELECT store_id, question_id, version, ultima_respuesta AS answer, count(*) AS observations,
       min(fecha_respuesta) AS valid_from,
       lead(min(fecha_respuesta)) OVER (PARTITION BY store_id, question_id ORDER BY version) AS valid_to
FROM numbered
GROUP BY store_id, question_id, version, ultima_respuesta
