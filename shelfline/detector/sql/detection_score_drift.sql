WITH weekly AS (
    SELECT library_object_id, date_trunc('week', received_at)::DATE AS week_start,
           count(*) AS detections, avg(score) AS mean_score
    FROM rec_inferences
    JOIN rec_recognitions USING (recognition_id)
    WHERE library_object_id IS NOT NULL AND score BETWEEN 0 AND 1
    GROUP BY ALL
), compared AS (
    SELECT this.*, sum(past.mean_score * past.detections) / sum(past.detections) AS baseline_score
    FROM weekly this
    LEFT JOIN weekly past ON past.library_object_id = this.library_object_id
        AND past.week_start BETWEEN this.week_start - 28 AND this.week_start - 7
    GROUP BY ALL
)
SELECT *, mean_score / nullif(baseline_score, 0) AS score_ratio FROM compared
