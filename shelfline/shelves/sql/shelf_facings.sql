-- uses: placed_boxes
SELECT * FROM placed_boxes WHERE recognition_id IS NOT NULL AND y_center IS NOT NULL
