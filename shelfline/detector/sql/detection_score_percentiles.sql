SELECT inference_id, library_object_id, score,
       count(*) OVER (PARTITION BY library_object_id) AS object_detections,
       cume_dist() OVER (PARTITION BY library_object_id ORDER BY score) AS score_percentile
FROM rec_inferences
WHERE library_object_id IS NOT NULL AND score BETWEEN 0 AND 1
