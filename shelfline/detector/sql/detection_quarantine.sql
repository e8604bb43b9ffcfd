-- uses: detection_boxes
SELECT inference_id, seen.recognition_id, score, bounding_box,
       CASE WHEN coalesce(x_min, x_max, y_min, y_max, width, height) IS NULL THEN 'no_box'
            WHEN x_min + x_max + y_min + y_max + width + height IS NULL THEN 'incomplete'
            WHEN x_max <= x_min OR y_max <= y_min THEN 'no_area'
            WHEN abs(width - (x_max - x_min)) > 1 OR abs(height - (y_max - y_min)) > 1
                THEN 'size_mismatch'
            WHEN score IS NULL OR score NOT BETWEEN 0 AND 1 THEN 'bad_score'
            WHEN photo.recognition_id IS NULL THEN 'no_photo' END AS reason
FROM rec_inferences seen
JOIN detection_boxes USING (inference_id)
LEFT JOIN rec_recognitions photo ON photo.recognition_id = seen.recognition_id
WHERE reason IS NOT NULL
