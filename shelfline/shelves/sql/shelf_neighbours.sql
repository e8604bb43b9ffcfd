-- uses: shelf_facings
SELECT least(l.library_object_id, r.library_object_id) AS object_a,
       greatest(l.library_object_id, r.library_object_id) AS object_b,
       count(*) AS touches, count(*) FILTER (l.library_object_id < r.library_object_id) AS a_left,
       count(DISTINCT l.recognition_id) AS photos
FROM shelf_facings l
JOIN shelf_facings r ON r.recognition_id = l.recognition_id AND r.shelf_row = l.shelf_row
    AND r.shelf_position = l.shelf_position + 1
WHERE l.library_object_id <> r.library_object_id
GROUP BY ALL
