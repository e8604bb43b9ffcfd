-- uses: visit_sightings, mart_products
SELECT store_id, month_start,
       count(*) FILTER (large AND NOT small) AS familiares,
       count(*) FILTER (small AND NOT large) AS personales,
       count(*) FILTER (large = small) AS mixto,
       count(*) FILTER (large IS NULL) AS unlisted,
       count(*) AS facings
FROM visit_sightings
LEFT JOIN (
    SELECT library_object_id, bool_or(presentation = 'Familiares') AS large,
           bool_or(presentation = 'Personales') AS small
    FROM mart_products
    GROUP BY ALL
) USING (library_object_id)
WHERE store_id IS NOT NULL AND visit_date IS NOT NULL
GROUP BY ALL
