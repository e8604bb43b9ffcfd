SELECT img_id, image.recognition_id AS event_id, run.recognition_id,
       (epoch_us(run.received_at) - epoch_us(image.received_at)) / 1e6 AS latency_s
FROM (SELECT DISTINCT * FROM app_images WHERE is_active) image
LEFT JOIN rec_recognitions run ON run.event_id = image.recognition_id
    AND abs(epoch_us(run.received_at) - epoch_us(image.received_at)) <= 3600e6
