-- uses: shelf_facings
SELECT recognition_id, shelf_row, min(shelf_position) AS first_position, library_object_id,
       count(*) AS facings,
       count(*) OVER (PARTITION BY recognition_id, library_object_id) AS object_blocks
FROM (
    SELECT *, shelf_position - row_number() OVER (
        PARTITION BY recognition_id, shelf_row, library_object_id ORDER BY shelf_position) AS block
    FROM shelf_facings
    WHERE library_object_id IS NOT NULL
)
GROUP BY recognition_id, shelf_row, library_object_id, block
