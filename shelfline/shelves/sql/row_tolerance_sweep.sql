-- uses: detection_boxes, photo_row_tolerance
WITH factors(factor_pct) AS (VALUES (40), (50), (60), (75), (100)),
opened AS (
    SELECT factor_pct, recognition_id, row_number() OVER top_down AS from_top,
           coalesce(y_center - lag(y_center) OVER top_down
                    > greatest(factor_pct / 100 * median_height, 10), true) AS opens_row
    FROM detection_boxes
    JOIN (SELECT *, unnest([40, 50, 60, 75, 100]) AS factor_pct FROM photo_row_tolerance)
        USING (recognition_id)
    WHERE y_center IS NOT NULL
    WINDOW top_down AS (PARTITION BY factor_pct, recognition_id ORDER BY y_center, inference_id)
), row_sizes AS (
    SELECT factor_pct, recognition_id, count(*) AS facings
    FROM (
        SELECT *, sum(opens_row::INT) OVER (
            PARTITION BY factor_pct, recognition_id ORDER BY from_top) AS row_index
        FROM opened
    )
    GROUP BY factor_pct, recognition_id, row_index
), photos AS (
    SELECT factor_pct, recognition_id, count(*) AS all_rows, count(*) FILTER (facings = 1) AS singles
    FROM row_sizes
    GROUP BY ALL
)
SELECT factors.factor_pct, count(tried.recognition_id) AS photos,
       coalesce(sum(tried.all_rows), 0)::BIGINT AS shelf_rows,
       coalesce(sum(tried.singles), 0)::BIGINT AS single_rows,
       count(*) FILTER (tried.all_rows <> usual.all_rows) AS changed_photos
FROM factors
LEFT JOIN photos tried USING (factor_pct)
LEFT JOIN photos usual ON usual.recognition_id = tried.recognition_id AND usual.factor_pct = 60
GROUP BY ALL
