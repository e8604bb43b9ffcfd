-- uses: detection_boxes, detection_quarantine
WITH salvaged AS (
    SELECT inference_id, recognition_id, reason AS fault,
           [TRY_CAST(regexp_extract(
                lower(bounding_box), '"' || name || '"\s*:\s*"?([-+.0-9e]+)"?\s*[,}]', 1) AS DOUBLE)
            FOR name IN ['x_min', 'x_max', 'width', 'y_min', 'y_max', 'height']] AS found
    FROM detection_quarantine
    WHERE reason NOT IN ('bad_score', 'no_photo')
), reread AS (
    SELECT inference_id, salvaged.recognition_id, fault,
           [coalesce([x_min, x_max, width, y_min, y_max, height][n], found[n])
            FOR n IN range(1, 7)] AS box
    FROM salvaged
    JOIN detection_boxes USING (inference_id)
), edges AS (
    SELECT *, coalesce(box[1], box[2] - abs(box[3])) AS x1,
           coalesce(box[2], box[1] + abs(box[3])) AS x2,
           coalesce(box[4], box[5] - abs(box[6])) AS y1,
           coalesce(box[5], box[4] + abs(box[6])) AS y2
    FROM reread
)
SELECT inference_id, recognition_id, fault, coalesce(x1 <> x2 AND y1 <> y2, false) AS repaired,
       if(repaired, least(x1, x2), NULL) AS x_min, if(repaired, greatest(x1, x2), NULL) AS x_max,
       if(repaired, least(y1, y2), NULL) AS y_min, if(repaired, greatest(y1, y2), NULL) AS y_max
FROM edges
