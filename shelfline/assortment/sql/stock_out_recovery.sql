-- uses: out_of_stock_events
WITH spells AS (
    SELECT library_object_id, back_date, (coalesce(back_date, last_date) - visit_date)::INT AS days
    FROM out_of_stock_events
    JOIN (SELECT store_id, max(visit_date) AS last_date FROM facings_by_turn GROUP BY store_id)
        USING (store_id)
), steps AS (
    SELECT library_object_id, days,
           (SELECT count(*) FROM spells other
            WHERE other.library_object_id = spell.library_object_id
              AND other.days >= spell.days) AS open_spells,
           count(back_date) AS restocked
    FROM spells spell
    GROUP BY library_object_id, days
)
SELECT *,
       product(1 - restocked / open_spells) OVER (PARTITION BY library_object_id ORDER BY days)
           AS still_out_share
FROM steps
