-- uses: shelf_facings
SELECT inference_id, recognition_id, shelf_row, gap_from, x_min AS gap_to,
       floor((x_min - gap_from) / typical_width)::BIGINT AS missing_facings
FROM (
    SELECT *,
           quantile_disc(x_max - x_min, 0.5) OVER (PARTITION BY recognition_id, shelf_row)
               AS typical_width,
           max(x_max) OVER (PARTITION BY recognition_id, shelf_row ORDER BY shelf_position
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_from
    FROM shelf_facings
    WHERE x_max > x_min AND y_max > y_min
)
WHERE x_min - gap_from >= typical_width
