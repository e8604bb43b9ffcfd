WITH parsed AS (
    SELECT inference_id, recognition_id,
           [if(json_type(field) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST(field AS DOUBLE), NULL)
            FOR field IN json_extract(
                if(json_valid(bounding_box), bounding_box, '{}'),
                ['$.x_min', '$.x_max', '$.y_min', '$.y_max', '$.width', '$.height'])] AS box
    FROM rec_inferences
)
SELECT inference_id, recognition_id, box[1] AS x_min, box[2] AS x_max, box[3] AS y_min,
       box[4] AS y_max, box[5] AS width, box[6] AS height,
       (box[1] + box[2]) / 2 AS x_center, (box[3] + box[4]) / 2 AS y_center
FROM parsed
