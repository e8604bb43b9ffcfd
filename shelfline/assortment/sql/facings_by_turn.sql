-- uses: visit_sightings
SELECT store_id, visit_id, visit_date, library_object_id, count(*) AS facings,
       dense_rank() OVER (PARTITION BY store_id ORDER BY created_at_ts, visit_id) AS turn
FROM visit_sightings
WHERE store_id IS NOT NULL AND visit_date IS NOT NULL AND library_object_id IS NOT NULL
GROUP BY store_id, visit_id, created_at_ts, visit_date, library_object_id
