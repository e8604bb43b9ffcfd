-- uses: shelf_facings
SELECT library_object_id, shelf_level, count(*) AS facings,
       count(*) / sum(count(*)) OVER (PARTITION BY library_object_id) AS share
FROM (
    SELECT *, dense_rank() OVER (PARTITION BY recognition_id ORDER BY row_index)::INT AS shelf_level
    FROM shelf_facings
)
WHERE library_object_id IS NOT NULL
GROUP BY library_object_id, shelf_level
