"""Test audit and detector reports on synthetic rows against hand-calculated results."""

from datetime import date, timedelta

import pytest

from shelfline.audits import jobs as audits
from shelfline.detector import jobs as detector
from tests.support import at, make_detection, collect_sorted_rows, write_raw_tables

MONDAY = at("2025-02-03 06:00")


def records(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


@pytest.fixture(scope="module")
def untidy(tmp_path_factory):
    sunday = MONDAY - timedelta(microseconds=1)
    tables = {
        "app_users": records("user_id role is_active", (1, 2), (2, 2, False), (3, 1)),
        "app_stores": records("store_id is_active", (1,), (2, False)),
        "app_routes": records(
            "route_id user_id store_id", (1, 1, 1), (2, 1, 2), (3, 9, None)
        ),
        "app_visits": records(
            "visit_id user_id store_id created_at completed_at is_active",
            *[(1, 1, 1, MONDAY, sunday), (2, 2, None, sunday), (3, 3, 9)],
            (4, 1, 9, None, None, None),
        ),
        "app_images": records(
            "img_id visit_id original_url recognition_id schema is_active",
            *[(1, 1, "a", 10, "N1, Frío ")] * 2,
            *[(2, 2, "a"), (3, 2, "", 77, "N1, "), (4, 1, ""), (5, 3, "a")],
            (6, 1, None, None, None, False),
        ),
        "rec_recognitions": records(
            "recognition_id event_id labeled_image_path is_approved",
            *[(1, 10, "x", False), (2, 10, None, True), (3, None)],
        ),
        "rec_inferences": records(
            "inference_id recognition_id library_object_id",
            *[(1, 1, 31), (2, 1, 31), (3, 3, 33), (4, None, 99), (5, 8, None)],
        ),
        "catalog_entries": records(
            "entry_id kind name train_name",
            *[
                (1, "task"),
                (20, "product", None, "cola"),
                (33, "library_object", "cola"),
            ],
            *[(31, "library_object", "Cola"), (32, "library_object", "Cola")],
        ),
        "app_questions": records(
            "question_id task_id question_text question_type is_active",
            *[
                (1, 1, "Góndola", "Text"),
                (2, 1, "RACK", "Number", False),
                (3, 20, "x", None, False),
            ],
        ),
        "app_product_questions": records("prod_id question_id", (20, 3), (20, 3)),
        "app_auto_responses": records(
            "aut_resp_id visit_id question_id",
            *[(1, 1, 1), (2, 1, 1), (3, 1, 2), (4, 1, 3), (5, 1, None), (6, 4, 1)],
        ),
    }
    return write_raw_tables(tmp_path_factory.mktemp("untidy"), tables)


def test_orphan_audit_counts_duplicates_and_accepts_inactive_parents(spark, untidy):
    counts = {
        name: tuple(rest)
        for name, *rest in collect_sorted_rows(audits.raw_orphan_audit(spark, untidy))
    }
    assert counts["app_visits.store_id"] == (4, 1, 2, 1)
    assert counts["app_routes.store_id"] == (3, 1, 0, 0)
    assert counts["app_images.recognition_id"] == (7, 4, 1, 1)
    assert counts["app_questions.task_id"] == (3, 0, 1, 1)
    assert counts["app_responses.visit_id"] == (0, 0, 0, 0)


def test_repeated_key_audit_excludes_null_keys(spark, untidy):
    assert collect_sorted_rows(audits.repeated_key_audit(spark, untidy)) == [
        ("auto_answer", 4, 1, 1, 2),
        ("image_url", 2, 2, 4, 4),
        ("library_name", 2, 1, 1, 2),
        ("product_question", 1, 1, 1, 2),
        ("recognition_event", 1, 1, 1, 2),
        ("user_answer", 0, 0, 0, 0),
    ]


def test_row_funnel_assigns_first_matching_outcome(spark, untidy):
    assert collect_sorted_rows(audits.mart_row_funnel(spark, untidy)) == [
        ("app_auto_responses", "excluded_text", 1),
        ("app_auto_responses", "inactive_question", 1),
        ("app_auto_responses", "kept", 2),
        ("app_auto_responses", "unknown_question", 1),
        ("app_auto_responses", "visit_dropped", 1),
        ("app_images", "inactive", 1),
        ("app_images", "kept", 2),
        ("app_images", "repeated_url", 3),
        ("app_images", "visit_dropped", 1),
        ("app_visits", "inactive", 1),
        ("app_visits", "kept", 2),
        ("app_visits", "not_agent", 1),
    ]


def test_consistency_audit_counts_violations_per_rule(spark, untidy):
    assert collect_sorted_rows(audits.mart_consistency_audit(spark, untidy)) == [
        ("detection_without_image", 5, 3),
        ("image_without_detections", 2, 1),
        ("response_null", 2, 2),
        ("response_repeated", 2, 2),
        ("route_store_missing", 2, 1),
        ("visit_negative_duration", 2, 1),
        ("visit_store_missing", 2, 1),
        ("visit_user_missing", 2, 1),
    ]


def test_reused_photo_audit_requires_valid_visits_and_non_empty_urls(spark, untidy):
    assert collect_sorted_rows(audits.reused_photo_audit(spark, untidy)) == [
        ("a", 2, 2, 1, 2, at("2025-02-02 23:59:59.999999"), at("2025-02-03"))
    ]


def test_unmapped_objects_report_reason(spark, untidy):
    assert collect_sorted_rows(detector.unmapped_detected_objects(spark, untidy)) == [
        (31, "Cola", "no_product", 2, 1),
        (33, "cola", "no_active_question", 1, 1),
        (99, None, "not_in_library", 1, 0),
    ]


def test_weekly_quality_splits_weeks_at_local_midnight(spark, untidy):
    assert collect_sorted_rows(detector.recognition_weekly_quality(spark, untidy)) == [
        (date(2025, 1, 27), None, 1, 0, 0, 0, None),
        (date(2025, 2, 3), "Frío", 1, 1, 0, 1, 0),
    ]


def test_lag_of_exactly_one_day_is_not_late(spark, raw_folder):
    lags = [
        timedelta(days=1),
        timedelta(days=1, microseconds=1),
        timedelta(seconds=-1),
        None,
    ]
    rows = [
        {"resp_id": n, "received_at": MONDAY, "created_at": lag and MONDAY - lag}
        for n, lag in enumerate(lags)
    ]
    report_df = audits.late_arrival_report(spark, raw_folder(app_responses=rows * 2))
    assert collect_sorted_rows(report_df) == [
        ("app_responses", MONDAY.date(), 4, 1, 1, 1, 86_400.000001)
    ]


def test_review_queue_selects_first_twenty_unreviewed_by_score_then_id(
    spark, raw_folder
):
    detections = [make_detection(n, 1, None, score=0.5) for n in range(25)]
    detections += [
        make_detection(30, 1, None, score=0),
        make_detection(31, 1, None, score=-1),
    ]
    folder = raw_folder(
        rec_inferences=[
            *detections,
            make_detection(32, 2, None, score=0),
            make_detection(33, 9, None, score=0),
        ],
        rec_recognitions=records("recognition_id is_approved", (1,), (2, False)),
    )
    queue = collect_sorted_rows(
        detector.detection_review_queue(spark, folder), "queue_rank", "inference_id"
    )
    assert queue == list(enumerate([30, *range(19)], 1))


def test_tied_scores_have_same_percentile(spark, raw_folder):
    scores = enumerate([0.0, 0.5, 0.5, 1.0, -1.0, None])
    folder = raw_folder(
        rec_inferences=[make_detection(n, 1, None, score=score) for n, score in scores]
    )
    ranked_df = detector.detection_score_percentiles(spark, folder)
    assert [row[3:] for row in collect_sorted_rows(ranked_df)] == [
        (4, 0.25),
        (4, 0.75),
        (4, 0.75),
        (4, 1),
    ]


def test_drift_baseline_spans_four_calendar_weeks_weighted_by_detection_count(
    spark, raw_folder
):
    scores = [(0, 0.9), (0, 0.9), (1, 0.3), (4, 0.35), (5, 0.65), (10, 0.5)]
    folder = raw_folder(
        rec_inferences=[
            make_detection(n, n, None, score=score)
            for n, (_, score) in enumerate(scores)
        ],
        rec_recognitions=[
            {"recognition_id": n, "received_at": MONDAY + timedelta(weeks=week)}
            for n, (week, _) in enumerate(scores)
        ],
    )
    drift = collect_sorted_rows(
        detector.detection_score_drift(spark, folder), "week_start", "score_ratio"
    )
    assert [ratio for _, ratio in drift] == pytest.approx([None, 1 / 3, 0.5, 2, None])
