-- uses: facings_by_turn
WITH due AS (
    SELECT store_id, library_object_id, turn + 1 AS turn, facings AS last_facings
    FROM facings_by_turn
    SEMI JOIN (SELECT store_id, library_object_id, turn + 1 AS turn FROM facings_by_turn)
        USING (store_id, library_object_id, turn)
)
SELECT visit_id, library_object_id, store_id, visit_date, last_facings,
       (SELECT min(later.visit_date) FROM facings_by_turn later
        WHERE later.store_id = due.store_id AND later.library_object_id = due.library_object_id
          AND later.turn > due.turn) AS back_date
FROM due
ANTI JOIN facings_by_turn USING (store_id, library_object_id, turn)
JOIN (SELECT DISTINCT store_id, turn, visit_id, visit_date FROM facings_by_turn) USING (store_id, turn)
