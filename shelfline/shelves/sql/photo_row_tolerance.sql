-- uses: detection_boxes
SELECT recognition_id, count(*) AS detections, count(height) AS heights,
       quantile_disc(height, 0.5) AS median_height,
       greatest(0.6::DOUBLE * median_height, 10) AS row_tolerance
FROM detection_boxes
GROUP BY recognition_id
