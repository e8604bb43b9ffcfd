-- uses: shelf_facings
SELECT recognition_id, shelf_row, count(*) AS facings, count(DISTINCT library_object_id) AS objects,
       min(x_min) AS x_from, max(x_max) AS x_to,
       string_agg(coalesce(library_object_id::VARCHAR, '?'), ',' ORDER BY shelf_position) AS layout
FROM shelf_facings
GROUP BY ALL
