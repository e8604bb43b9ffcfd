-- uses: placed_boxes
SELECT inference_id, recognition_id, event_id, library_object_id, score, shelf_row, shelf_position
FROM placed_boxes
LEFT JOIN rec_recognitions USING (recognition_id)
