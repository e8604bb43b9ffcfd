SELECT library_object_id,
       row_number() OVER (PARTITION BY library_object_id ORDER BY score, inference_id)::INT
           AS queue_rank,
       inference_id, recognition_id, score, labeled_image_path AS labeled_url
FROM rec_inferences
JOIN rec_recognitions USING (recognition_id)
WHERE library_object_id IS NOT NULL AND score BETWEEN 0 AND 1 AND is_approved IS NULL
QUALIFY queue_rank <= 20
