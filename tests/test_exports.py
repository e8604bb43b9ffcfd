"""Test star schema integrity and the JSON round trip of exported documents."""

import json
from collections import defaultdict
from pathlib import Path

import pytest

from shelfline.exports import jobs, star
from shelfline.marts.graph import open_marts
from tests.support import (
    AGENT,
    LandingZone,
    at,
    box,
    make_detection,
    collect_sorted_rows,
    spec_rows,
)


def test_documents_contain_all_source_rows_in_order(spark, small):
    def group_spec_rows(spec_name, columns, order_by):
        groups = defaultdict(list)
        for key, *row in spec_rows(
            spec_name, small, columns, f"true ORDER BY {order_by}"
        ):
            groups[key].append(tuple(row))
        return groups

    detection_columns = (
        "img_id, inference_id, library_object_id, shelf_row, shelf_position"
    )
    detections = group_spec_rows(
        "shelf_facts", detection_columns, "shelf_row[2:]::INT, shelf_position"
    )
    images = group_spec_rows(
        "mart_images", "visit_id, img_id, original_url, labeled_url, is_approved", "2"
    )
    responses = group_spec_rows(
        "mart_responses",
        "visit_id, question_id, resp_id, ultima_respuesta, fuente",
        "2, 3",
    )
    stores = {
        row[0]: row
        for row in spec_rows("mart_stores", small, "store_id, client_name, cedi")
    }
    visits = spec_rows(
        "mart_visits", small, "visit_id, user_id, created_at_ts, store_id"
    )
    expected = [
        (
            visit_id,
            user_id,
            start,
            stores.get(store_id),
            [(*row, detections[row[0]]) for row in images[visit_id]],
            responses[visit_id],
        )
        for visit_id, user_id, start, store_id in sorted(visits)
    ]
    assert sorted(jobs.visit_documents_export(spark, small).collect()) == expected


def test_export_preserves_edge_case_values_and_overwrites_previous_export(
    spark, tiny, raw_folder
):
    # A synthetic remark, and a local time in the session time zone's DST gap.
    remark = ' "a"\\\r\n\t 😀 '
    max_bigint = 2**63 - 1
    start = at("2025-03-09 08:30:00.000001")
    folder = raw_folder(
        app_users=[AGENT],
        app_visits=[{"visit_id": max_bigint, "user_id": 1, "created_at": start}],
        app_images=[
            {
                "img_id": 1,
                "visit_id": max_bigint,
                "original_url": "",
                "recognition_id": 7,
            }
        ],
        rec_recognitions=[{"recognition_id": 3, "event_id": 7}],
        rec_inferences=[
            make_detection(-row, 3, box(0, 100 * row)) for row in range(11)
        ],
        app_questions=[{"question_id": 1, "task_id": 1}],
        catalog_entries=[{"entry_id": 1, "kind": "task"}],
        app_responses=[
            {"resp_id": 5, "visit_id": max_bigint, "question_id": 1, "value": remark}
        ],
    )
    jobs.visit_documents_export(spark, tiny)
    exported_df = jobs.visit_documents_export(spark, folder)
    [(visit_id, _, local_start, store, [image], answers)] = exported_df.collect()
    assert (visit_id, local_start, store) == (max_bigint, start.replace(hour=2), None)
    assert (image.original_url, image.labeled_url, answers) == (
        "",
        None,
        [(1, 5, remark, "user")],
    )
    assert [detection.shelf_row for detection in image.detections] == [
        f"r{row}" for row in range(11)
    ]

    [json_path] = Path(exported_df.inputFiles()[0].removeprefix("file:")).parent.glob(
        "*.json"
    )
    assert json.loads(json_path.read_bytes())["store"] is None


def test_surrogate_keys_are_stable_and_all_facts_join_to_dimension(spark, tmp_path):
    visits = [{"visit_id": n, "user_id": 1, "store_id": n or None} for n in (0, 5, 9)]
    landing_zone = LandingZone(
        spark, tmp_path, {"app_users": [AGENT], "app_visits": visits}
    )

    def build_store_members():
        members_df = jobs.report_star_schema(spark, landing_zone.marts).filter(
            "dimension = 'store'"
        )
        return collect_sorted_rows(
            members_df, "member_id", "member_key", "status", "visits"
        )

    store_5, store_9, unknown_store = build_store_members()
    assert (store_5[2:], unknown_store[2:]) == (("inferred", 1), ("unknown", 1))
    landing_zone.deliver(app_stores=[{"store_id": 2}, {"store_id": 5}])
    assert build_store_members()[1:] == [
        (*store_5[:2], "listed", 1),
        store_9,
        unknown_store,
    ]
    fact_df, dim_df = map(
        landing_zone.marts.warehouse.read, ("fact_visits", "dim_store")
    )
    assert fact_df.join(dim_df, fact_df.store_key == dim_df.member_key).count() == 3


def test_id_colliding_with_reserved_key_raises_integrity_error(spark, raw_folder):
    marts = open_marts(spark, raw_folder(app_stores=[{"store_id": star.UNKNOWN_KEY}]))
    with pytest.raises(
        star.ReferentialIntegrityError, match="store key .* has 2 members"
    ):
        jobs.report_star_schema(spark, marts.in_sandbox())
