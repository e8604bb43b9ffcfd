WITH members AS (
    SELECT DISTINCT recognition_id, library_object_id AS item FROM rec_inferences
    WHERE recognition_id IS NOT NULL AND library_object_id IS NOT NULL
), baskets AS (
    SELECT count(DISTINCT recognition_id) AS total, greatest(10, total / 500) AS needed FROM members
), singles AS (
    SELECT recognition_id, item, count(*) OVER (PARTITION BY item) AS photos,
           photos / (SELECT total FROM baskets) AS chance
    FROM members
), pairs AS (
    SELECT recognition_id, [a.item, b.item] AS items, a.chance * b.chance AS chance,
           count(*) OVER (PARTITION BY a.item, b.item) AS found
    FROM singles a JOIN singles b USING (recognition_id) WHERE b.item > a.item
    QUALIFY found >= (SELECT needed FROM baskets)
), triples AS (
    SELECT recognition_id, a.items || [b.item] AS items, a.chance * b.chance AS chance,
           count(*) OVER (PARTITION BY a.items, b.item) AS found_3
    FROM pairs a JOIN singles b USING (recognition_id) WHERE b.item > a.items[2]
    QUALIFY found_3 >= (SELECT needed FROM baskets)
), quadruples AS (
    SELECT recognition_id, a.items || [b.item] AS items, a.chance * b.chance AS chance,
           count(*) OVER (PARTITION BY a.items, b.item) AS found_4
    FROM triples a JOIN singles b USING (recognition_id) WHERE b.item > a.items[3]
    QUALIFY found_4 >= (SELECT needed FROM baskets)
)
SELECT array_to_string(items, ',') AS object_ids, len(items)::INT AS set_size, count(*) AS photos,
       count(*) / (SELECT total FROM baskets) AS support,
       count(*) / (SELECT total FROM baskets) / max(chance) AS lift
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY items
