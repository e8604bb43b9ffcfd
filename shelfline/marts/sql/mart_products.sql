-- uses: mart_questions
SELECT prod_id, question_id, known.entry_id AS library_object_id, product.name AS display_name,
       question_level, task_name, coalesce(presentation, 'Mixto') AS presentation
FROM app_product_questions
JOIN mart_questions USING (question_id)
JOIN catalog_entries product ON product.kind = 'product' AND product.entry_id = prod_id
LEFT JOIN catalog_entries known ON known.kind = 'library_object' AND known.name = product.train_name
