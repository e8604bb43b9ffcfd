"""Tests for shelf analysis jobs, using shelves with known ground-truth layouts."""

import math
import random
from collections import defaultdict
from itertools import product

import pytest

from shelfline.marts.graph import open_marts
from shelfline.shelves import jobs, rows
from tests.support import (
    AGENT,
    area_under_roc,
    assert_same_rows,
    box,
    make_detection,
    sort_rows,
    read_raw_tables,
    collect_sorted_rows,
    spec_rows,
)

WIDTH, HEIGHT = 50, 120


@pytest.fixture
def photographed(raw_folder):
    """Return a factory that builds raw tables from a photo-to-visit mapping and detections."""

    def build(visit_by_photo, detections, subscene_types=None):
        return raw_folder(
            app_users=[AGENT],
            app_visits=[
                {"visit_id": visit, "user_id": 1}
                for visit in set(visit_by_photo.values())
            ],
            app_images=[
                {
                    "img_id": n,
                    "visit_id": visit,
                    "original_url": str(n),
                    "recognition_id": -n,
                }
                | {"subscene_type": (subscene_types or {}).get(n)}
                for n, visit in visit_by_photo.items()
            ],
            rec_recognitions=[
                {"recognition_id": n, "event_id": -n} for n in visit_by_photo
            ],
            rec_inferences=detections,
        )

    return build


def make_shelf_detections(photo_id, shelf, columns=None, levels=None, zoom=1.0):
    """Yield detections for a shelf section. An ID's last three digits encode level and column."""
    rng = random.Random(photo_id)
    columns = columns or range(len(shelf[0]))
    levels = levels or range(len(shelf))
    for level in levels:
        for column in columns:
            x = (column - columns[0]) * (WIDTH + 4) + rng.uniform(-2, 2)
            y = (level - levels[0]) * (HEIGHT + 40) + rng.uniform(-2, 2)
            bbox = box(
                zoom * x, zoom * y, zoom * (WIDTH + rng.uniform(-2, 2)), zoom * HEIGHT
            )
            yield make_detection(
                1000 * photo_id + 100 * level + column,
                photo_id,
                bbox,
                shelf[level][column],
            )


def random_shelf(seed, levels=4, blocks=20):
    rng = random.Random(seed)
    labels = [[rng.randrange(40) for _ in range(blocks)] for _ in range(levels)]
    return [[label for label in level for _ in range(2)] for level in labels]


def test_overlapping_photos_count_each_facing_once(spark, photographed):
    shelf = random_shelf(1)
    # The last photo covers the middle section, zoomed in and without the top level.
    detections = [
        *make_shelf_detections(1, shelf, range(0, 14)),
        *make_shelf_detections(2, shelf, range(28, 40), zoom=0.8),
        *make_shelf_detections(3, shelf, range(19, 33)),
        *make_shelf_detections(4, shelf, range(9, 24), range(1, 4), zoom=1.5),
    ]
    folder = photographed(dict.fromkeys((1, 2, 3, 4), 1), detections)
    stitched_rows = jobs.visit_photo_stitching(spark, folder).collect()

    assert len(stitched_rows) == len(detections)
    assert {row.shelf_id for row in stitched_rows} == {1}
    facings = {row["inference_id"] % 1000 for row in detections}
    assert sorted(
        row.inference_id % 1000 for row in stitched_rows if row.counted
    ) == sorted(facings)
    for row in stitched_rows:
        level, column = divmod(row.inference_id % 1000, 100)
        assert row.counted or row.duplicate_of % 1000 == row.inference_id % 1000
        assert row.shelf_x == pytest.approx(
            column * (WIDTH + 4) + WIDTH / 2, abs=WIDTH / 2
        )
        assert row.shelf_y == pytest.approx(
            level * (HEIGHT + 40) + HEIGHT / 2, abs=WIDTH / 2
        )


@pytest.mark.parametrize(
    ("first", "second", "furniture", "facings"),
    [
        (range(11), range(11), {}, 11),
        (range(15), range(5, 20), {1: "anaquel"}, 20),
        (range(20), range(20), {1: "anaquel", 2: "enfriador"}, 40),
        (range(11), range(8, 20), {}, 23),
    ],
    ids=["retake", "half overlap", "other furniture", "too little to tell"],
)
def test_single_row_stitching_depends_on_overlap_and_subscene_type(
    spark, photographed, first, second, furniture, facings
):
    shelf = [[column // 3 for column in range(20)]]
    detections = [
        *make_shelf_detections(1, shelf, first),
        *make_shelf_detections(2, shelf, second),
    ]
    stitched_df = jobs.visit_photo_stitching(
        spark, photographed({1: 1, 2: 1}, detections, furniture)
    )
    assert stitched_df.where("counted").count() == facings


def test_retakes_are_stitched_across_photo_of_similar_shelf(spark, photographed):
    shelf = random_shelf(1, levels=3, blocks=6)
    similar_shelf = [level[::2] for level in shelf]
    detections = [
        *make_shelf_detections(1, shelf),
        *make_shelf_detections(2, similar_shelf),
        *make_shelf_detections(3, shelf),
    ]
    stitched_df = jobs.visit_photo_stitching(
        spark, photographed({1: 1, 2: 1, 3: 1}, detections)
    )
    assert set(
        collect_sorted_rows(stitched_df, "recognition_id", "shelf_id", "counted")
    ) == {
        (1, 1, True),
        (2, 2, True),
        (3, 1, False),
    }


def test_retakes_are_stitched_across_many_intervening_photos(spark, photographed):
    shelf = random_shelf(1, levels=3, blocks=6)
    similar_shelf = [level[::2] for level in shelf]
    # Retakes are separated by similar shelves in visit 1 and by another subscene type in visit 2.
    visit_by_photo = dict.fromkeys(range(1, 71), 1) | dict.fromkeys(range(101, 131), 2)
    subscene_types = dict.fromkeys(visit_by_photo, "anaquel") | dict.fromkeys(
        range(102, 130), "enfriador"
    )
    retake_ids = (1, 70, 101, 130)
    detections = [
        row
        for n in visit_by_photo
        for row in make_shelf_detections(n, shelf if n in retake_ids else similar_shelf)
    ]
    stitched_df = jobs.visit_photo_stitching(
        spark, photographed(visit_by_photo, detections, subscene_types)
    )
    retakes_df = stitched_df.where(f"recognition_id IN {retake_ids}")
    assert set(
        collect_sorted_rows(retakes_df, "recognition_id", "shelf_id", "counted")
    ) == {
        (1, 1, True),
        (70, 1, False),
        (101, 101, True),
        (130, 101, False),
    }


def test_display_photos_are_stitched_within_same_store(spark, small, raw_folder):
    tables = read_raw_tables(small)
    original_visits = {
        photo["recognition_id"]: photo["visit_id"]
        for photo in tables["rec_display_photos"]
    }
    folder = raw_folder(
        app_users=[AGENT],
        app_visits=[{"visit_id": visit, "user_id": 1} for visit in range(20)],
        rec_display_photos=[
            photo | {"visit_id": photo["visit_id"] % 20}
            for photo in tables["rec_display_photos"]
            if photo["visit_id"]
        ],
        rec_display_inferences=tables["rec_display_inferences"],
    )
    assignments = set(
        collect_sorted_rows(
            jobs.display_photo_stitching(spark, folder), "recognition_id", "shelf_id"
        )
    )
    same_visit = [
        original_visits[photo] == original_visits[shelf]
        for photo, shelf in assignments
        if photo != shelf
    ]
    assert len(same_visit) > 0.3 * len(assignments) and sum(same_visit) >= 0.97 * len(
        same_visit
    )


def test_similar_shelves_and_different_visits_are_not_stitched(spark, photographed):
    shelf = random_shelf(1)
    same_top_level = [shelf[0], *random_shelf(2)[1:]]
    detections = [
        *make_shelf_detections(1, shelf),
        *make_shelf_detections(2, same_top_level),
        *make_shelf_detections(3, shelf),
    ]
    stitched_df = jobs.visit_photo_stitching(
        spark, photographed({1: 1, 2: 1, 3: 2}, detections)
    )
    assert all(
        row.counted and row.shelf_id == row.recognition_id
        for row in stitched_df.collect()
    )


def test_photo_is_not_stitched_to_cluttered_photo(spark, photographed):
    shelf = [list(range(12))]
    clutter = [
        detection | {"recognition_id": 1}
        for layer in range(3, 8)
        for detection in make_shelf_detections(
            layer, [[100 * layer] * 12], range(4, 12), zoom=1.1
        )
    ]
    detections = [
        *make_shelf_detections(1, shelf),
        *clutter,
        *make_shelf_detections(2, shelf),
    ]
    stitched_df = jobs.visit_photo_stitching(
        spark, photographed({1: 1, 2: 1}, detections)
    )
    assert all(row.counted for row in stitched_df.collect())


def test_overlapping_crops_of_real_photos_are_stitched(spark, small, photographed):
    columns = (
        "recognition_id, inference_id, library_object_id, x_min, x_max, y_min, y_max"
    )
    valid_box_filter = (
        "recognition_id IS NOT NULL AND x_max > x_min + 1 AND y_max > y_min + 1"
    )
    boxes_by_photo = defaultdict(list)
    for photo, *boxes in sort_rows(
        spec_rows("placed_boxes", small, columns, valid_box_filter)
    ):
        boxes_by_photo[photo].append(boxes)
    large_photos = {
        photo: boxes for photo, boxes in boxes_by_photo.items() if len(boxes) >= 30
    }

    rng, detections = random.Random(5), []
    for photo, boxes in large_photos.items():
        left_edges = sorted(left for _, _, left, *_ in boxes)
        start = left_edges[len(left_edges) // 4]
        end = left_edges[3 * len(left_edges) // 4]
        for inference_id, label, left, right, top, bottom in boxes:
            width, height = right - left, bottom - top
            if left <= end:
                detections.append(
                    make_detection(
                        -inference_id, -photo, box(left, top, width, height), label
                    )
                )
            if left >= start:
                shifted_left = left - start + rng.uniform(-0.05, 0.05) * width
                zoomed_bbox = box(
                    *(1.3 * value for value in (shifted_left, top, width, height))
                )
                detections.append(
                    make_detection(inference_id, photo, zoomed_bbox, label)
                )
    visit_by_photo = {
        crop_id: photo for photo in large_photos for crop_id in (photo, -photo)
    }
    stitched_df = jobs.visit_photo_stitching(
        spark, photographed(visit_by_photo, detections)
    )

    boxes = collect_sorted_rows(
        stitched_df.where("NOT counted"), "inference_id", "duplicate_of"
    )
    right = sum(inference_id == -original_id for inference_id, original_id in boxes)
    expected_duplicates = len(detections) - len(
        {abs(row["inference_id"]) for row in detections}
    )
    assert right >= 0.99 * len(boxes)
    assert right >= 0.85 * expected_duplicates


@pytest.fixture
def chain_of_stores(photographed):
    base_layout = [[1, 1, 2, 3], [4, 5, 5, 6]]
    shelves = dict.fromkeys(range(1, 21), base_layout)
    shelves[21] = base_layout[::-1]
    shelves[22] = [level[::-1] for level in base_layout]
    shelves[23] = [[7, 8, 9, None]]
    detections = [
        row
        for photo, shelf in shelves.items()
        for row in make_shelf_detections(photo, shelf)
    ]
    return photographed({photo: photo for photo in shelves}, detections)


def test_inferred_planogram_matches_most_common_layout(spark, chain_of_stores):
    planogram_df = jobs.inferred_planograms(spark, chain_of_stores).where("photos > 1")
    assert collect_sorted_rows(
        planogram_df, "library_object_id", "photos", "usual_level", "usual_left_object"
    ) == [
        (1, 22, 1, 2),
        (2, 22, 1, 1),
        (3, 22, 1, 2),
        (4, 22, 2, 5),
        (5, 22, 2, 4),
        (6, 22, 2, 5),
    ]


def test_each_deviation_lowers_corresponding_compliance_score(spark, chain_of_stores):
    compliance_df = jobs.inferred_planogram_compliance(spark, chain_of_stores)
    scores = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            compliance_df, "recognition_id", *compliance_df.columns[-4:]
        )
    }
    assert scores[1] == pytest.approx((1, 1, 1, 0))
    assert scores[21] == pytest.approx((1, 0, 1, 1 / 3))
    assert scores[22][:3] == pytest.approx((1, 1, 0))
    assert scores[23] == (0, None, None, 1)


def test_shuffling_labels_in_real_photos_increases_deviation(spark, small, raw_folder):
    tables = read_raw_tables(small)
    detections_by_photo = defaultdict(list)
    for detection in tables["rec_inferences"]:
        detections_by_photo[detection["recognition_id"]].append(detection)
    rng = random.Random(6)
    shuffled_ids = rng.sample(
        sorted(detections_by_photo.keys() - {None}), len(detections_by_photo) // 10
    )
    for photo in shuffled_ids:
        labels = [
            detection["library_object_id"] for detection in detections_by_photo[photo]
        ]
        for detection, label in zip(
            detections_by_photo[photo], rng.sample(labels, len(labels))
        ):
            detection["library_object_id"] = label

    compliance_df = jobs.inferred_planogram_compliance(spark, raw_folder(**tables))
    eligible_pdf = compliance_df.where(
        "objects >= 5 AND departure IS NOT NULL"
    ).toPandas()
    assert (
        area_under_roc(
            eligible_pdf.recognition_id.isin(shuffled_ids), eligible_pdf.departure
        )
        >= 0.7
    )


def test_missing_products_increase_deviation(spark, photographed):
    base_layout = [[1, 2, 3], [4, 5, 6]]
    shelves = dict.fromkeys(range(1, 21), base_layout) | {
        21: base_layout[:1],
        22: [[1]],
    }
    detections = [
        row
        for photo, shelf in shelves.items()
        for row in make_shelf_detections(photo, shelf)
    ]
    compliance_df = jobs.inferred_planogram_compliance(
        spark, photographed({n: n for n in shelves}, detections)
    )
    deviations = dict(collect_sorted_rows(compliance_df, "recognition_id", "departure"))
    assert [deviations[n] for n in (1, 21, 22)] == pytest.approx(
        [0, 0.28, 0.58], abs=0.05
    )


def test_dropping_half_of_objects_from_real_photos_increases_deviation(
    spark, small, raw_folder
):
    tables = read_raw_tables(small)
    tables["rec_inferences"] = [
        detection
        for detection in tables["rec_inferences"]
        if (photo := detection["recognition_id"] or 1) % 10
        or ((detection["library_object_id"] or 0) + photo // 10) % 2
    ]
    baseline, downsampled = (
        dict(
            collect_sorted_rows(
                jobs.inferred_planogram_compliance(spark, folder),
                "recognition_id",
                "departure",
            )
        )
        for folder in (small, raw_folder(**tables))
    )
    increased = [
        downsampled[n] > baseline[n]
        for n in downsampled
        if n % 10 == 0 and downsampled[n] and baseline[n]
    ]
    assert len(increased) > 50 and sum(increased) >= 0.7 * len(increased)


def test_long_row_layout_preserves_facing_order(spark, raw_folder):
    labels = [n % 7 or None for n in range(2 * rows.FACINGS_PER_PIECE + 5)]
    detections = [
        make_detection(-n, 1, box(10 * n, 0), label) for n, label in enumerate(labels)
    ]
    layouts_df = jobs.shelf_row_layouts(spark, raw_folder(rec_inferences=detections))
    expected_layout = ",".join(str(label or "?") for label in labels)
    assert collect_sorted_rows(layouts_df, "facings", "objects", "layout") == [
        (len(labels), 6, expected_layout)
    ]


def test_common_layouts_can_span_multiple_chunks(spark, raw_folder, monkeypatch):
    monkeypatch.setattr(rows, "FACINGS_PER_PIECE", 3)
    shelves = ["12", "12", "123", "123", "12345", "12345", "12354", "1234567", "1", "1"]
    detections = [
        make_detection(10 * photo + column, photo, box(10 * column, 0), int(label))
        for photo, labels in enumerate(shelves)
        for column, label in enumerate(labels)
    ]
    marts = open_marts(spark, raw_folder(rec_inferences=detections))
    common_df = rows.find_common_layouts(marts.detections, marts.settings, one_in=4)
    assert collect_sorted_rows(common_df) == [
        ("1,2", 2, 8),
        ("1,2,3", 2, 8),
        ("1,2,3,4,5", 2, 8),
    ]


def test_gap_starts_at_running_max_of_right_edges(spark, raw_folder):
    boxes = [box(0, 0, 60), box(5, 0), box(40, 0), box(85, 0), box(104, 0), box(124, 0)]
    folder = raw_folder(
        rec_inferences=[make_detection(n, 1, bbox) for n, bbox in enumerate(boxes)]
    )
    gaps_df = jobs.shelf_empty_gaps(spark, folder)
    assert collect_sorted_rows(
        gaps_df, "inference_id", "gap_from", "missing_facings"
    ) == [(3, 60, 2), (5, 114, 1)]


def test_tilt_correction_separates_merged_shelf_rows(spark, raw_folder):
    slopes = {1: 0.0, 2: 0.3, 3: -0.5}
    detections, expected = [], []
    for photo, slope in slopes.items():
        for row, column in product(range(3), range(12)):
            x = column * WIDTH
            bbox = box(x, 1.2 * HEIGHT * row + slope * x, WIDTH, HEIGHT)
            expected.append(
                (len(detections), math.degrees(math.atan(slope)), f"r{row}", column + 1)
            )
            detections.append(
                make_detection(len(detections), photo, bbox, 10 * row + column // 3)
            )
    folder = raw_folder(
        rec_inferences=[*detections, make_detection(999, None, box(0, 0))]
    )

    uncorrected_df = open_marts(spark, folder).recognitions.where("recognition_id > 1")
    assert set(collect_sorted_rows(uncorrected_df, "shelf_row")) == {("r0",)}
    corrected_df = jobs.levelled_shelf_rows(spark, folder).drop(
        "recognition_id", "library_object_id"
    )
    assert_same_rows(corrected_df, expected)


def test_tilt_correction_detects_small_slopes_and_ignores_jitter(spark, raw_folder):
    slopes = {1: 0.06, 2: -0.09} | dict.fromkeys(range(3, 40), 0.0)
    rng = random.Random(7)
    detections = []
    expected = []
    for (photo, slope), row, column in product(slopes.items(), range(3), range(30)):
        x = column * WIDTH
        y = 1.2 * HEIGHT * row + rng.uniform(-2, 2)
        expected.append((len(detections), f"r{row}", slope != 0))
        bbox = box(x, y + slope * x, WIDTH, HEIGHT)
        detections.append(
            make_detection(len(detections), photo, bbox, 10 * row + column // 3)
        )
    corrected_df = jobs.levelled_shelf_rows(
        spark, raw_folder(rec_inferences=detections)
    )
    assert_same_rows(
        corrected_df.selectExpr("inference_id", "shelf_row", "tilt_deg != 0"), expected
    )
