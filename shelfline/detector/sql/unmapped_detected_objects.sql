-- uses: mart_products
SELECT library_object_id, known.name AS object_name,
       CASE WHEN known.entry_id IS NULL THEN 'not_in_library'
            WHEN known.name IN (SELECT train_name FROM catalog_entries WHERE kind = 'product')
                THEN 'no_active_question'
            ELSE 'no_product' END AS reason,
       detections, photos
FROM (
    SELECT library_object_id, count(*) AS detections, count(DISTINCT recognition_id) AS photos
    FROM rec_inferences
    ANTI JOIN mart_products USING (library_object_id)
    WHERE library_object_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN catalog_entries known ON kind = 'library_object' AND entry_id = library_object_id
