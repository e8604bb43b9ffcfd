"""Test mart business rules on handcrafted rows. All names and URLs are fictitious."""

import pytest

from shelfline import Marts, Settings
from shelfline.marts.jobs import mart_users
from shelfline.sources.raw import FolderTables
from tests.support import AGENT, at, box, make_detection, collect_sorted_rows

VISIT = {
    "visit_id": 1,
    "user_id": 1,
    "store_id": 9,
    "completed_at": at("2025-02-01 18:00"),
}


@pytest.fixture
def marts_of(spark, raw_folder):
    def build_marts(settings=None, **tables):
        tables = {"app_users": [AGENT], "app_visits": [VISIT]} | tables
        return Marts(FolderTables(spark, raw_folder(**tables)), settings)

    return build_marts


def test_title_case_splits_words_only_on_ascii_spaces(marts_of):
    names = ["ÁNGEL LUMO-TAVEZ", " ana  d'ORO", "a\tb\xa0c", "", None]
    users = [
        AGENT | {"user_id": user_id, "fullname": name}
        for user_id, name in enumerate(names)
    ]
    title_cased = [
        name
        for _, name in collect_sorted_rows(
            marts_of(app_users=users).users, "user_id", "fullname"
        )
    ]
    assert title_cased == ["Ángel Lumo-tavez", " Ana  D'oro", "A\tb\xa0c", "", None]


def test_visits_and_routes_of_inactive_agents_are_retained(marts_of):
    users = [
        AGENT,
        AGENT | {"user_id": 2, "is_active": False},
        {"user_id": 3, "role": 1},
    ]
    rows = [
        {
            "visit_id": row_id,
            "route_id": row_id,
            "user_id": user_id,
            "is_active": is_active,
        }
        for row_id, (user_id, is_active) in enumerate(
            [
                (1, True),
                (2, True),
                (3, True),
                (4, True),
                (None, True),
                (1, None),
                (1, False),
            ]
        )
    ]
    marts = marts_of(app_users=users, app_visits=rows, app_routes=rows)
    assert collect_sorted_rows(marts.users, "user_id") == [(1,)]
    assert (
        collect_sorted_rows(marts.visits, "visit_id")
        == collect_sorted_rows(marts.routes, "route_id")
        == [(0,), (1,)]
    )


def test_agent_role_and_utc_offset_are_configurable(marts_of):
    marts = marts_of(
        Settings(agent_role=7, hours_behind_utc=-2), app_users=[AGENT | {"role": 7}]
    )
    assert collect_sorted_rows(marts.visits, "completed_at_ts") == [
        (at("2025-02-01 20:00"),)
    ]


def test_product_joins_fan_out_on_duplicate_question_links_and_library_names(marts_of):
    marts = marts_of(
        catalog_entries=[
            {"entry_id": 1, "kind": "product", "name": "Cola", "train_name": "cola"},
            {"entry_id": 2, "kind": "product", "name": "Agua", "train_name": "COLA"},
            {"entry_id": 3, "kind": "library_object", "name": "cola"},
            {"entry_id": 4, "kind": "library_object", "name": "cola"},
        ],
        app_questions=[
            {"question_id": 1, "question_text": "Envase FAMILIAR"},
            {"question_id": 2, "question_text": None},
            {"question_id": 3, "is_active": False},
        ],
        app_product_questions=[
            {"prod_id": product_id, "question_id": question_id}
            for product_id, question_id in [(1, 1), (2, 2), (2, 2), (1, 3), (3, 1)]
        ],
    )
    assert collect_sorted_rows(
        marts.products, "prod_id", "library_object_id", "presentation"
    ) == [
        (1, 3, "Familiares"),
        (1, 4, "Familiares"),
        (2, None, "Mixto"),
        (2, None, "Mixto"),
    ]


def test_images_keep_lowest_id_per_url_and_join_first_recognition_per_event(marts_of):
    images = [
        {"img_id": 1, "visit_id": 404, "original_url": "a"},
        {"img_id": 2, "visit_id": 1, "original_url": "a", "recognition_id": 70},
        {"img_id": 3, "visit_id": 1, "original_url": "a"},
        {"img_id": 4, "visit_id": 1, "original_url": None},
        {"img_id": 5, "visit_id": 1, "original_url": None},
        {"img_id": 6, "visit_id": 1, "original_url": "", "recognition_id": 8},
    ]
    recognitions = [
        {
            "recognition_id": 9,
            "event_id": 70,
            "labeled_image_path": "rerun",
            "is_approved": True,
        },
        {
            "recognition_id": 8,
            "event_id": 70,
            "labeled_image_path": None,
            "is_approved": False,
        },
        {"recognition_id": 7, "event_id": None, "labeled_image_path": "stray"},
    ]
    result_df = marts_of(app_images=images, rec_recognitions=recognitions).images
    assert collect_sorted_rows(result_df, "img_id", "labeled_url", "is_approved") == [
        (2, None, False),
        (4, None, None),
        (6, None, None),
    ]


def get_shelf_positions(marts_of, boxes, recognition_id=1):
    detections = [
        make_detection(n, recognition_id, box_json) for n, box_json in enumerate(boxes)
    ]
    positions_df = marts_of(rec_inferences=detections).recognitions
    return [
        f"{row}.{position}"
        for _, row, position in collect_sorted_rows(
            positions_df, "inference_id", *positions_df.columns[-2:]
        )
    ]


@pytest.mark.parametrize("photo", [1, None])
def test_unparseable_boxes_are_assigned_to_first_shelf_rows(marts_of, photo):
    boxes = [
        "{}",
        "bad",
        box(50, 0),
        box(10, 5),
        box(30, 18),
        box(0, 60),
        box(5, 61, height=200),
    ]
    expected = ["r0.1", "r1.1", "r2.2", "r2.1", "r3.1", "r4.1", "r5.1"]
    assert get_shelf_positions(marts_of, boxes, photo) == expected


def test_consecutive_boxes_within_tolerance_share_shelf_row(marts_of):
    boxes = [box(0, 0), box(20, 12), box(40, 24), box(60, 36.25)]
    assert get_shelf_positions(marts_of, boxes) == ["r0.1", "r0.2", "r0.3", "r1.1"]


def test_row_tolerance_uses_lower_median_and_enforces_minimum(marts_of):
    boxes = [
        box(0, 49, 10, 2),
        box(20, 59, 10, 2),
        box(40, 21, 10, 100),
        box(60, 21, 9, 100),
    ]
    assert get_shelf_positions(marts_of, boxes) == ["r0.1", "r0.2", "r1.1", "r1.2"]


def get_final_answers(marts_of, auto=(), typed=(), settings=None, **question):
    response_key = {"visit_id": 1, "question_id": 1}
    default_question = {
        "question_id": 1,
        "task_id": 5,
        "question_type": "Number",
        "question_text": "Piezas",
    }
    marts = marts_of(
        settings,
        catalog_entries=[{"entry_id": 5, "kind": "task"}],
        app_questions=[default_question | question],
        app_auto_responses=[
            response_key | {"aut_resp_id": n, "answer": value} for n, value in auto
        ],
        app_responses=[
            response_key | {"resp_id": n, "value": value, "created_at": created_at}
            for n, value, created_at in typed
        ],
    )
    return collect_sorted_rows(
        marts.responses, "resp_id", "ultima_respuesta", "fuente", "fecha_respuesta"
    )


NOON = at("2025-02-01 12:00")
TYPED_AT = at("2025-02-01 17:55")


@pytest.mark.parametrize(
    "case, expected",
    [
        ({"auto": [(1, "3")]}, [(1, "3", "auto", NOON)]),
        ({"auto": [(1, "3")], "question_type": "Text"}, [(1, None, "user", NOON)]),
        ({"auto": [(1, "3")], "question_type": None}, [(1, None, "user", NOON)]),
        (
            {"auto": [(1, "3")], "typed": [(8, "4", TYPED_AT)]},
            [(1, "4", "user", TYPED_AT)],
        ),
        ({"auto": [(1, "3")], "typed": [(8, "4", None)]}, [(1, "3", "auto", NOON)]),
        ({"typed": [(8, "4", None)]}, [(8, None, "auto", None)]),
        (
            {"typed": [(7, "4", TYPED_AT), (8, None, TYPED_AT), (9, "6", None)]},
            [(8, None, "user", TYPED_AT)],
        ),
        (
            {"auto": [(1, "3"), (1, "3"), (2, "3")]},
            [(1, "3", "auto", NOON), (2, "3", "auto", NOON)],
        ),
        ({"auto": [(1, "3")], "question_text": "TRACKING"}, []),
        ({"auto": [(1, "3")], "question_text": None}, []),
        ({"auto": [(1, "3")], "question_text": "GÓNDOLA"}, [(1, "3", "auto", NOON)]),
        (
            {"auto": [(1, "3")], "typed": [(8, "4", TYPED_AT)], "is_active": False},
            [(8, "4", "user", TYPED_AT)],
        ),
        ({"auto": [(1, "3")], "typed": [(8, "4", TYPED_AT)], "task_id": 6}, []),
        (
            {
                "auto": [(1, "3")],
                "question_text": "GÓNDOLA",
                "settings": Settings(fold_accents=True),
            },
            [],
        ),
        (
            {
                "auto": [(1, "3")],
                "typed": [(8, "4", TYPED_AT)],
                "settings": Settings(one_clock=True),
            },
            [(1, "4", "user", NOON)],
        ),
    ],
)
def test_answer_precedence(marts_of, case, expected):
    assert get_final_answers(marts_of, **case) == expected


def test_shelf_facts_deduplicate_facings_per_visit(marts_of):
    marts = marts_of(
        app_visits=[VISIT, VISIT | {"visit_id": 2}],
        app_images=[
            {
                "img_id": n,
                "visit_id": visit_id,
                "original_url": str(n),
                "recognition_id": event_id,
            }
            for n, visit_id, event_id in [
                (1, 1, 70),
                (2, 1, 70),
                (3, 2, 70),
                (4, 2, 71),
            ]
        ],
        rec_recognitions=[
            {"recognition_id": recognition_id, "event_id": event_id}
            for recognition_id, event_id in [(10, 70), (11, 70), (12, 71), (13, 71)]
        ],
        rec_inferences=[
            make_detection(recognition_id, recognition_id, None)
            for recognition_id in (10, 11, 13)
        ],
    )
    facts = collect_sorted_rows(marts.shelf_facts, "visit_id", "inference_id", "img_id")
    assert facts == [(1, 10, 1), (2, 10, 3)]


def test_mart_job_overwrites_its_catalog_table(spark, raw_folder):
    mart_users(spark, raw_folder(app_users=[AGENT]))
    mart_users(spark, raw_folder(app_users=[AGENT | {"user_id": 2}]))
    assert collect_sorted_rows(spark.table("marts.users"), "user_id") == [(2,)]
