-- uses: visit_sightings, mart_products
WITH shown AS (
    SELECT DISTINCT month_start, store_id, library_object_id FROM visit_sightings
    WHERE store_id IS NOT NULL AND visit_date IS NOT NULL
), detectable AS (
    SELECT DISTINCT prod_id, library_object_id FROM mart_products WHERE library_object_id IS NOT NULL
), audited AS (
    SELECT month_start, count(DISTINCT store_id) AS stores_audited FROM shown GROUP BY ALL
), seen AS (
    SELECT month_start, prod_id, count(DISTINCT store_id) AS stores
    FROM shown JOIN detectable USING (library_object_id)
    GROUP BY ALL
)
SELECT month_start, prod_id, stores_audited, coalesce(stores, 0) AS stores_seen,
       stores_seen / stores_audited AS distribution
FROM (SELECT *, unnest((SELECT list(DISTINCT prod_id) FROM detectable)) AS prod_id FROM audited)
LEFT JOIN seen USING (month_start, prod_id)
