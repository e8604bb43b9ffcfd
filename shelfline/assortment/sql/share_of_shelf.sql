-- uses: visit_sightings, mart_stores
SELECT cedi, month_start, library_object_id, count(*) AS facings,
       count(*) / sum(count(*)) OVER (PARTITION BY cedi, month_start) AS share,
       rank() OVER (PARTITION BY cedi, month_start ORDER BY count(*) DESC)::INT AS share_rank
FROM visit_sightings
LEFT JOIN mart_stores USING (store_id)
WHERE visit_date IS NOT NULL AND library_object_id IS NOT NULL
GROUP BY cedi, month_start, library_object_id
