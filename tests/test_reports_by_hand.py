"""Test shelf, assortment and fieldwork reports on synthetic rows against hand-computed results."""

import math
from datetime import date, timedelta

import pytest

from shelfline.assortment import jobs as assortment
from shelfline.fieldwork import jobs as fieldwork
from shelfline.shelves import jobs as shelves
from tests.support import (
    AGENT,
    assert_same_rows,
    at,
    box,
    make_detection,
    collect_sorted_rows,
)
from tests.test_assortment import make_visit_photo_tables

FEBRUARY = date(2025, 2, 1)


def make_photo(*facings):
    """Build the detections for one photo from ``(bbox, label)`` pairs."""
    return [
        make_detection(n, 1, bbox, label) for n, (bbox, label) in enumerate(facings)
    ]


def test_row_tolerance_uses_lower_median_height_or_minimum(spark, raw_folder):
    detections = make_photo(
        *((box(0, 0, height=height), 1) for height in (10, 20, 30, 40)), ("", 1)
    )
    folder = raw_folder(
        rec_inferences=[*detections, make_detection(9, None, '{"height": "50"}')]
    )
    tolerances = collect_sorted_rows(shelves.photo_row_tolerance(spark, folder))
    assert tolerances == [(1, 5, 4, 20, 12), (None, 1, 0, None, 10)]


def test_gap_equal_to_tolerance_does_not_split_shelf_row(spark, raw_folder):
    detections = make_photo(
        *((box(0, y, height=100), 1) for y in (0, 50, 125)), (None, 1)
    )
    assert collect_sorted_rows(
        shelves.row_tolerance_sweep(spark, raw_folder(rec_inferences=detections))
    ) == [
        (40, 1, 3, 3, 1),
        (50, 1, 2, 1, 0),
        (60, 1, 2, 1, 0),
        (75, 1, 1, 0, 1),
        (100, 1, 1, 0, 1),
    ]


def test_blocks_and_neighbours_split_on_null_labels_but_not_gaps(spark, raw_folder):
    labels_by_x = {0: 5, 500: 5, 510: None, 520: 5, 530: 3, 540: 5, 550: None, 560: 7}
    folder = raw_folder(
        rec_inferences=make_photo(
            *((box(x, 0), labels_by_x[x]) for x in labels_by_x), (None, 5)
        )
    )
    assert [
        block[1:]
        for block in collect_sorted_rows(shelves.shelf_product_blocks(spark, folder))
    ] == [
        ("r1", 1, 5, 2, 3),
        ("r1", 4, 5, 1, 3),
        ("r1", 5, 3, 1, 1),
        ("r1", 6, 5, 1, 3),
        ("r1", 8, 7, 1, 1),
    ]
    assert collect_sorted_rows(shelves.shelf_neighbours(spark, folder)) == [
        (3, 5, 2, 1, 1)
    ]


def test_shelf_levels_are_ordered_numerically(spark, raw_folder):
    facings = [
        (box(0, 100 * level), 5 if level in (2, 10) else None) for level in range(1, 12)
    ]
    folder = raw_folder(rec_inferences=make_photo(*facings, (None, 5)))
    assert collect_sorted_rows(shelves.shelf_level_placement(spark, folder)) == [
        (5, 2, 1, 0.5),
        (5, 10, 1, 0.5),
    ]


@pytest.fixture
def stocked(raw_folder):
    """Assortment data: object 1 is family size, 2 both sizes, 3 undetected and 9 a competitor's."""
    visits = [
        (1, 0, [1, 1, 2]),
        (1, 1, [1, 2, 2, 9]),
        (1, 2, [None]),
        (1, 3, [9]),
        (1, 4, [9]),
    ]
    return raw_folder(
        **make_visit_photo_tables([*visits, (1, 28, [1]), (2, 0, [None])]),
        catalog_entries=[
            *(
                {"entry_id": n, "kind": "library_object", "name": str(n)}
                for n in (1, 2, 3)
            ),
            *(
                {"entry_id": 10 + n, "kind": "product", "train_name": str(n)}
                for n in (1, 2, 3)
            ),
        ],
        app_questions=[
            {"question_id": 1, "question_text": "Familiar"},
            {"question_id": 2, "question_text": "personal"},
        ],
        app_product_questions=[
            {"prod_id": product_id, "question_id": question_id}
            for product_id, question_id in [(11, 1), (11, 1), (12, 1), (12, 2), (13, 2)]
        ],
    )


def test_monthly_share_of_shelf_distribution_and_presentation_mix(spark, stocked):
    def get_february_report(job):
        return job(spark, stocked).filter("month(month_start) = 2").drop("month_start")

    assert_same_rows(
        get_february_report(assortment.share_of_shelf),
        [(None, n, 3, 1 / 3, 1) for n in (1, 2, 9)],
    )
    distribution = collect_sorted_rows(
        get_february_report(assortment.product_distribution)
    )
    assert distribution == [(11, 2, 1, 0.5), (12, 2, 1, 0.5), (13, 2, 0, 0)]
    mix = collect_sorted_rows(get_february_report(assortment.store_presentation_mix))
    assert mix == [(1, 3, 0, 3, 4, 10), (2, 0, 0, 0, 1, 1)]


def test_change_reports_skip_visits_without_labeled_detections(spark, stocked):
    assert collect_sorted_rows(assortment.out_of_stock_events(spark, stocked)) == [
        (3, 1, 1, date(2025, 2, 4), 1, date(2025, 3, 1)),
        (3, 2, 1, date(2025, 2, 4), 2, None),
        (5, 9, 1, date(2025, 3, 1), 1, None),
    ]
    assert collect_sorted_rows(
        assortment.shelf_change_between_visits(spark, stocked)
    ) == [
        (1, 1, 0, 1, 0, 2, 2 / 5),
        (3, 1, 1, 0, 2, 1, 1 / 4),
        (4, 1, 3, 0, 0, 1, 1),
        (5, 1, 4, 1, 1, 0, 0),
    ]


@pytest.fixture
def worked(raw_folder):
    """Fieldwork data: visits by agent 1 late on Saturday 2025-02-01 and agent 2 four weeks later."""

    def make_visit(visit_id, user_id, store_id, start, duration_min):
        start = at(start) + timedelta(hours=6)
        end = duration_min and start + timedelta(minutes=duration_min)
        ids = {"visit_id": visit_id, "user_id": user_id, "store_id": store_id}
        return ids | {
            "created_at": start,
            "completed_at": end,
            "visit_completed": bool(duration_min),
        }

    return raw_folder(
        app_users=[AGENT, AGENT | {"user_id": 2}],
        app_stores=[
            {"store_id": 1, "cedi_name": "NORTE", "lat": 20.0, "lon": -100.0},
            {"store_id": 2, "cedi_name": "norte", "lat": 21.0, "lon": -100.0},
            {"store_id": 3, "lat": 0.0, "lon": 0.0},
        ],
        app_routes=[
            {"route_id": n, "user_id": 1, "store_id": n // 2} for n in (2, 3, 6)
        ],
        app_visits=[
            make_visit(1, 1, 1, "2025-02-01 21:00", 30),
            make_visit(2, 1, 2, "2025-02-01 23:30", 60),
            make_visit(3, 1, 2, "2025-02-01 23:30", -5),
            make_visit(4, 2, 1, "2025-03-01 10:00", None),
        ],
    )


def test_agent_daily_activity_and_travel_legs(spark, worked):
    assert collect_sorted_rows(fieldwork.agent_daily_activity(spark, worked)) == [
        (1, FEBRUARY, 3, 3, 2, at("2025-02-01 21:00"), at("2025-02-02 00:30"), 90, 30),
        (2, date(2025, 3, 1), 1, 0, 1, at("2025-03-01 10:00"), None, 0, None),
    ]
    meters_per_degree = 6_371_000 * math.pi / 180
    expected_legs = [
        (2, 1, 1, 120, meters_per_degree, meters_per_degree / 2000),
        (3, 1, 2, -60, 0, None),
    ]
    assert_same_rows(fieldwork.agent_travel_legs(spark, worked), expected_legs)


def test_reports_include_inactive_weeks_and_unvisited_stores(spark, worked):
    first_week = date(2025, 1, 27)
    last_week = date(2025, 2, 24)
    assert collect_sorted_rows(fieldwork.route_weekly_coverage(spark, worked)) == [
        (1, first_week, 2, 1, 1, 0.5),
        (1, last_week, 2, 0, 0, 0),
        (2, first_week, 0, 0, 0, None),
        (2, last_week, 0, 0, 1, None),
    ]
    assert collect_sorted_rows(fieldwork.store_visit_recency(spark, worked)) == [
        (1, 2, date(2025, 3, 1), 2, 0, 28),
        (2, 1, FEBRUARY, 1, 28, None),
        (3, 0, None, None, None, None),
    ]


def test_rolling_coverage_window_includes_day_27_and_excludes_day_28(spark, worked):
    coverage = fieldwork.rolling_store_coverage(spark, worked).filter("cedi = 'Norte'")
    assert [
        covered
        for _, covered in collect_sorted_rows(coverage, "report_date", "covered_stores")
    ] == [2] * 28 + [1]


def test_rollup_distinguishes_subtotals_from_null_keys_and_always_emits_grand_total(
    spark, worked, raw_folder
):
    assert collect_sorted_rows(fieldwork.territory_rollup(spark, worked)) == [
        *((depth, None, None, None, 3, 2, 4, 2, 45) for depth in range(3)),
        (3, None, None, "Norte", 2, 2, 4, 2, 45),
        (3, None, None, None, 1, 0, 0, 0, None),
    ]
    empty_input_result = collect_sorted_rows(
        fieldwork.territory_rollup(spark, raw_folder())
    )
    assert empty_input_result == [(0, None, None, None, 0, 0, 0, 0, None)]
