-- uses: facings_by_turn
WITH compared AS (
    SELECT store_id, turn, coalesce(facings, 0) AS facings, coalesce(earlier, 0) AS earlier,
           visit_id, previous_visit_id
    FROM facings_by_turn
    FULL JOIN (
        SELECT store_id, library_object_id, turn + 1 AS turn, facings AS earlier,
               visit_id AS previous_visit_id
        FROM facings_by_turn
    ) USING (store_id, library_object_id, turn)
)
SELECT max(visit_id) AS visit_id, store_id, max(previous_visit_id) AS previous_visit_id,
       count(*) FILTER (earlier = 0) AS added, count(*) FILTER (facings = 0) AS removed,
       count(*) FILTER (earlier > 0 AND facings > 0) AS kept,
       sum(least(facings, earlier)) / sum(greatest(facings, earlier)) AS similarity
FROM compared
GROUP BY store_id, turn
HAVING sum(facings) > 0 AND sum(earlier) > 0
