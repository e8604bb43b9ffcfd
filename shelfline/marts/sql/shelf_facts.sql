-- uses: visit_sightings, placed_boxes, mart_stores
SELECT visit_id, inference_id, img_id, store_id, user_id, visit_date, cedi, scene_category,
       recognition_id, library_object_id, known.name AS object_name, score, shelf_row, shelf_position
FROM visit_sightings
JOIN (SELECT inference_id, shelf_row, shelf_position FROM placed_boxes) USING (inference_id)
LEFT JOIN mart_stores USING (store_id)
LEFT JOIN catalog_entries known ON known.kind = 'library_object' AND entry_id = library_object_id
