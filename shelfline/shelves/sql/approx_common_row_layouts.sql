-- uses: shelf_row_layouts
SELECT layout, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM shelf_row_layouts
WHERE facings >= 2
GROUP BY layout
QUALIFY estimated_rows * 1000 >= total_rows
