-- uses: numeric_answers
WITH medians AS (
    SELECT question_id, quantile_disc(number, 0.5) AS median_value FROM numeric_answers GROUP BY ALL
), norms AS (
    SELECT question_id, median_value,
           quantile_disc(abs(number - median_value), 0.5) AS median_deviation
    FROM numeric_answers JOIN medians USING (question_id)
    GROUP BY ALL
)
SELECT visit_id, question_id, resp_id, ultima_respuesta,
       if(number IS NULL, 'not_whole', 'outlier') AS reason, median_value, median_deviation
FROM numeric_answers
JOIN norms USING (question_id)
WHERE number IS NULL OR abs(number - median_value) > 10 * greatest(median_deviation, 1)
