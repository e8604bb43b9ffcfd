-- uses: detection_boxes, photo_row_tolerance
WITH opened AS (
    SELECT box.*, library_object_id, score,
           coalesce(y_center - lag(y_center) OVER top_down > row_tolerance, true) AS opens_row,
           row_number() OVER top_down AS from_top
    FROM detection_boxes box
    JOIN rec_inferences USING (inference_id)
    JOIN photo_row_tolerance photo ON photo.recognition_id IS NOT DISTINCT FROM box.recognition_id
    WINDOW top_down AS (
        PARTITION BY box.recognition_id
        ORDER BY y_center NULLS FIRST, x_center NULLS FIRST, inference_id)
), in_rows AS (
    SELECT *, sum(opens_row::INT) OVER (PARTITION BY recognition_id ORDER BY from_top) - 1 AS row_index
    FROM opened
)
SELECT *, 'r' || row_index AS shelf_row,
       row_number() OVER (
           PARTITION BY recognition_id, row_index
           ORDER BY x_min NULLS FIRST, x_center NULLS FIRST, inference_id)::INT AS shelf_position
FROM in_rows
