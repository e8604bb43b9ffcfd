-- uses: visit_sightings, mart_stores, mart_products
WITH spellings AS (
    SELECT business_type, nullif(array_to_string(list_transform(
               regexp_extract_all(lower(business_type), '[^\s\p{Z}]+'),
               lambda word: upper(word[1]) || word[2:]), ' '), '') AS tidy_type
    FROM (SELECT business_type FROM mart_stores UNION SELECT business_type FROM app_must_stock)
), core AS (
    SELECT DISTINCT tidy_type, prod_id, known.entry_id AS library_object_id
    FROM app_must_stock
    JOIN spellings USING (business_type)
    JOIN catalog_entries product ON product.kind = 'product' AND product.entry_id = prod_id
    JOIN catalog_entries known ON known.kind = 'library_object' AND known.name = product.train_name
), cards AS (
    SELECT store_id, date_trunc('month', visit_date)::DATE AS month_start, tidy_type,
           count(*) AS facings, list(DISTINCT library_object_id) AS shown,
           count(*) FILTER (library_object_id IN (SELECT library_object_id FROM mart_products)) AS own
    FROM visit_sightings
    JOIN mart_stores USING (store_id)
    LEFT JOIN spellings USING (business_type)
    WHERE visit_date IS NOT NULL AND library_object_id IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, month_start, tidy_type AS business_type, facings, own / facings AS own_share,
       count(DISTINCT prod_id) FILTER (list_contains(shown, library_object_id)) AS core_shown,
       count(DISTINCT prod_id) AS core_products,
       core_shown / nullif(core_products, 0) AS core_coverage
FROM cards
LEFT JOIN core USING (tidy_type)
GROUP BY store_id, month_start, tidy_type, facings, own
