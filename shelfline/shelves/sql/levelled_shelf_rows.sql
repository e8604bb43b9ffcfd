-- uses: detection_boxes, photo_row_tolerance
WITH stepped AS (
    SELECT box.*, library_object_id,
           x_center - lag(x_center) OVER alike AS across, y_max - lag(y_max) OVER alike AS down
    FROM detection_boxes box
    JOIN rec_inferences USING (inference_id)
    WINDOW alike AS (
        PARTITION BY box.recognition_id, library_object_id
        ORDER BY x_center NULLS FIRST, inference_id)
), measured AS (
    SELECT recognition_id, quantile_disc(down / across, 0.5) AS tilt
    FROM stepped
    WHERE library_object_id IS NOT NULL AND x_max > x_min AND abs(down) < (y_max - y_min) / 2
      AND across BETWEEN (x_max - x_min) / 2 AND (x_max - x_min) * 1.5
    GROUP BY recognition_id
    HAVING abs(tilt) * sqrt(count(*)) > 3 * (1 + 4 / (count(*) - 1)) * stddev(down / across)
), askew AS (
    SELECT recognition_id, tilt
    FROM stepped
    JOIN measured USING (recognition_id)
    JOIN photo_row_tolerance USING (recognition_id)
    GROUP BY recognition_id, tilt, row_tolerance
    HAVING abs(tilt) * (max(x_center) - min(x_center)) >= row_tolerance / 2
), levelled AS (
    SELECT *, if(tilt IS NULL, y_center, y_center - tilt * x_center) AS y
    FROM stepped
    JOIN photo_row_tolerance USING (recognition_id)
    LEFT JOIN askew USING (recognition_id)
), opened AS (
    SELECT *, coalesce(y - lag(y) OVER top_down > row_tolerance, true) AS opens_row,
           row_number() OVER top_down AS from_top
    FROM levelled
    WINDOW top_down AS (
        PARTITION BY recognition_id ORDER BY y NULLS FIRST, x_center NULLS FIRST, inference_id)
), in_rows AS (
    SELECT *, sum(opens_row::INT) OVER (PARTITION BY recognition_id ORDER BY from_top) AS row_count
    FROM opened
)
SELECT inference_id, recognition_id, library_object_id,
       degrees(atan(coalesce(tilt, 0))) AS tilt_deg, 'r' || (row_count - 1) AS shelf_row,
       row_number() OVER (
           PARTITION BY recognition_id, row_count
           ORDER BY x_min NULLS FIRST, x_center NULLS FIRST, inference_id)::INT AS shelf_position
FROM in_rows
