import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from shelfline.detector import jobs
from shelfline.detector.suppression import suppress_overlaps
from shelfline.marts.graph import open_marts
from shelfline.operators.hot_keys import MAX_GROUP_ROWS_SETTING
from shelfline.specs import spec_sql
from shelfline.session import spark_settings
from tests.support import (
    assert_same_rows,
    box,
    make_detection,
    connect_duckdb,
    collect_sorted_rows,
)

BOXES_JOIN_SQL = (
    f"({spec_sql('detection_boxes')}) box JOIN rec_inferences USING (inference_id)"
)


def sequential_suppression(folder):
    def exceeds_iou_threshold(a, b):
        width = min(a[1], b[1]) - max(a[0], b[0])
        height = min(a[3], b[3]) - max(a[2], b[2])
        intersection = max(width, 0) * max(height, 0)
        return (
            2 * intersection
            > sum((c[1] - c[0]) * (c[3] - c[2]) for c in (a, b)) - intersection
        )

    query = f"""
        SELECT inference_id, box.recognition_id, x_min, x_max, y_min, y_max FROM {BOXES_JOIN_SQL}
        WHERE box.recognition_id IS NOT NULL AND score BETWEEN 0 AND 1
          AND x_max > x_min AND y_max > y_min
        ORDER BY score DESC, inference_id"""
    kept_boxes, results = defaultdict(dict), []
    for inference_id, recognition_id, *bounds in (
        connect_duckdb(folder).execute(query).fetchall()
    ):
        suppressor_id = next(
            (
                n
                for n, other in kept_boxes[recognition_id].items()
                if exceeds_iou_threshold(other, bounds)
            ),
            None,
        )
        if suppressor_id is None:
            kept_boxes[recognition_id][inference_id] = bounds
        results.append(
            (inference_id, recognition_id, suppressor_id is None, suppressor_id)
        )
    return results


def test_suppression_matches_sequential_reference(spark, small):
    result_df = jobs.detection_overlap_suppression(spark, small)
    assert_same_rows(result_df, sequential_suppression(small))


@pytest.mark.parametrize(
    "group_rows, tile_side",
    [(100_000, 1024), (150, 1024), (40, 4)],
    ids=["fold", "ranks", "tiles"],
)
def test_suppression_handles_chained_overlaps_duplicates_and_ties(
    spark, raw_folder, group_rows, tile_side
):
    rng = random.Random(7)
    rows = [(1, box(3 * step, 0), 1 - step / 100) for step in range(45)]
    rows += [(2, box(0, 0), 0.5)] * 160
    rows += [(3, box(0, 0, 30), 0.9), (3, box(10, 0, 30), 0.8), (3, box(0, 0, -5), 0.9)]
    rows += [
        (3, box(0, 0), -1.0),
        (3, None, 0.5),
        (None, box(0, 0), 0.5),
        (3, box(1, 0, 30), 0.0),
    ]
    for _ in range(400):
        corner = rng.randrange(-40, 40), rng.randrange(-40, 40)
        rows.append(
            (4, box(*corner, *rng.choices(range(6, 40), k=2)), rng.randrange(11) / 10)
        )
    detections = [
        make_detection(n, recognition_id, box_json, 1, score)
        for n, (recognition_id, box_json, score) in enumerate(rows)
    ]
    folder = raw_folder(rec_inferences=detections)
    with spark_settings(spark, {MAX_GROUP_ROWS_SETTING: str(group_rows)}):
        result_df = suppress_overlaps(open_marts(spark, folder).detections, tile_side)
        assert_same_rows(result_df, sequential_suppression(folder))


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, small):
    query = f"""
        SELECT library_object_id, list(height ORDER BY height) FILTER (height IS NOT NULL),
               list(score ORDER BY score) FILTER (score BETWEEN 0 AND 1)
        FROM {BOXES_JOIN_SQL} WHERE library_object_id IS NOT NULL GROUP BY ALL ORDER BY 1"""
    reference_rows = connect_duckdb(small).execute(query).fetchall()
    result = collect_sorted_rows(jobs.approx_object_quantiles(spark, small))
    for (label, heights, scores), row in zip(reference_rows, result, strict=True):
        assert row[:3] == (label, len(heights or []), len(scores or []))
        quantile_cases = [(heights, 0.5), (scores, 0.1), (scores, 0.5), (scores, 0.9)]
        for (values, quantile), estimate in zip(quantile_cases, row[3:], strict=True):
            assert estimate in (values or [None])
            if values:
                min_rank = bisect_left(values, estimate) + 1
                max_rank = bisect_right(values, estimate)
                tolerance = len(values) / 10_000 + 1
                assert (
                    min_rank - tolerance
                    <= quantile * len(values)
                    <= max_rank + tolerance
                )


def test_quarantine_splits_input_into_quarantined_and_accepted_rows(spark, tiny):
    marts = open_marts(spark, tiny).in_sandbox()
    quarantined_df = jobs.detection_quarantine(spark, marts)
    quarantined_ids = {
        inference_id
        for (inference_id,) in collect_sorted_rows(quarantined_df, "inference_id")
    }
    assert (
        marts.warehouse.read("detections_quarantined").count()
        == len(quarantined_ids)
        > 0
    )
    valid_rows = [
        row
        for row in collect_sorted_rows(marts.detections)
        if row[0] not in quarantined_ids
    ]
    assert_same_rows(marts.warehouse.read("detections_accepted"), valid_rows)


def test_quarantine_writes_each_detection_once(spark, tiny, tmp_path):
    with spark_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with spark_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            marts = open_marts(spark, tiny).in_sandbox()
            jobs.detection_quarantine(spark, marts)
    file_metadata = [
        pq.read_metadata(path) for path in tmp_path.rglob("part-*.parquet")
    ]
    rows_written = sum(
        meta.num_rows for meta in file_metadata if "bounding_box" in meta.schema.names
    )
    assert rows_written == marts.detections.count()


def test_trailing_text_after_box_json_is_ignored(spark, raw_folder):
    detections = [make_detection(1, 1, box(100, 200) + " junk")]
    folder = raw_folder(
        rec_inferences=detections, rec_recognitions=[{"recognition_id": 1}]
    )
    assert collect_sorted_rows(
        jobs.detection_boxes(spark, folder), "x_min", "y_max"
    ) == [(100, 220)]
    assert jobs.detection_quarantine(spark, folder).isEmpty()


def test_label_confusion_is_derived_from_suppressed_boxes(spark, small):
    query = "SELECT inference_id, library_object_id, score FROM rec_inferences"
    predictions = {
        inference_id: rest
        for inference_id, *rest in connect_duckdb(small).execute(query).fetchall()
    }
    confusions_by_pair = defaultdict(list)
    for inference_id, recognition_id, is_kept, suppressor_id in sequential_suppression(
        small
    ):
        if not is_kept:
            (kept_label, kept_score), (label, score) = (
                predictions[suppressor_id],
                predictions[inference_id],
            )
            if kept_label != label and None not in (kept_label, label):
                confusions_by_pair[kept_label, label].append(
                    (recognition_id, kept_score - score)
                )
    expected = [
        (
            *pair,
            len(confusions),
            len(dict(confusions)),
            sum(margin for _, margin in confusions) / len(confusions),
        )
        for pair, confusions in confusions_by_pair.items()
    ]
    assert expected
    assert_same_rows(jobs.detector_label_confusion(spark, small), expected)


def test_repair_fixes_recoverable_boxes_and_returns_null_otherwise(spark, raw_folder):
    # Synthetic boxes, deliberately malformed for this test.
    valid_box = box(100, 200)
    recoverable = [
        valid_box.upper(),
        valid_box.replace("110", '"110"'),
        valid_box.replace("110", "null"),
        valid_box.replace('"width": 10', '"width": -10'),
        valid_box[: valid_box.index("width")],
        '{"crop":{"x_min":0,"y_min":0},"x_min":100,"x_max":110,"y_min":200,"y_max":220}',
        '{"x_min":110,"x_max":1e2,"y_min":200.0,"y_max":220}',
    ]
    unrecoverable = [
        None,
        "",
        "[100, 200, 110, 220]",
        box(100, 200, 0),
        valid_box[: valid_box.index("220") + 2],
    ]
    indexed_boxes = enumerate([*recoverable, *unrecoverable, valid_box])
    folder = raw_folder(
        rec_inferences=[make_detection(n, 1, box_json) for n, box_json in indexed_boxes]
    )
    outcomes = [
        row[3:]
        for row in collect_sorted_rows(jobs.repaired_detection_boxes(spark, folder))
    ]
    assert outcomes == (
        [(True, 100, 110, 200, 220)] * len(recoverable)
        + [(False, *[None] * 4)] * len(unrecoverable)
    )
