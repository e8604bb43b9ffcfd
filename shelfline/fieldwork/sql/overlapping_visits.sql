-- uses: mart_visits
SELECT a.visit_id AS visit_a, b.visit_id AS visit_b, user_id,
       (epoch_us(least(a.completed_at_ts, b.completed_at_ts))
        - epoch_us(greatest(a.created_at_ts, b.created_at_ts))) / 6e7 AS overlap_min,
       coalesce(a.store_id = b.store_id, false) AS same_store
FROM mart_visits a
JOIN mart_visits b USING (user_id)
WHERE a.visit_id < b.visit_id
  AND a.created_at_ts < a.completed_at_ts AND b.created_at_ts < b.completed_at_ts
  AND a.created_at_ts < b.completed_at_ts AND b.created_at_ts < a.completed_at_ts
