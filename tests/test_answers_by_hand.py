"""Test the answer reports on small synthetic inputs against hand-computed results."""

import pytest

from shelfline.answers import jobs
from shelfline.marts.jobs import latest_user_answers
from tests.support import (
    AGENT,
    assert_same_rows,
    at,
    make_detection,
    collect_sorted_rows,
)

NUMBER, TEXT, RETIRED = 1, 2, 3


def noon(day):
    return at(f"2025-02-{day:02} 12:00")


@pytest.fixture
def answered(raw_folder):
    """Return a factory that writes raw tables containing the given answers.

    User answers are ``(id, visit, question, value, day)`` tuples; automatic answers omit the day.
    """

    def build(user_answers=(), auto_answers=(), **tables):
        entries = [{"entry_id": 1, "kind": "task"}, *tables.pop("catalog_entries", [])]
        return raw_folder(
            app_users=[AGENT],
            app_visits=[
                {"visit_id": n, "user_id": 1, "store_id": 7} for n in range(1, 12)
            ],
            catalog_entries=entries,
            app_questions=[
                {
                    "question_id": NUMBER,
                    "task_id": 1,
                    "question_type": "Number",
                    "question_text": "",
                },
                {
                    "question_id": TEXT,
                    "task_id": 1,
                    "question_type": "Text",
                    "question_text": "",
                },
                {"question_id": RETIRED, "task_id": 1, "is_active": False},
            ],
            app_responses=[
                dict(zip(("resp_id", "visit_id", "question_id", "value"), row))
                | {"created_at": day and noon(day)}
                for *row, day in user_answers
            ],
            app_auto_responses=[
                dict(zip(("aut_resp_id", "visit_id", "question_id", "answer"), row))
                for row in auto_answers
            ],
            **tables,
        )

    return build


def test_latest_answer_by_time_then_id(spark, answered):
    tied = [
        (1, 1, TEXT, "a", 2),
        (2, 1, TEXT, None, 2),
        (3, 1, TEXT, "c", 1),
        (4, 1, TEXT, "d", None),
    ]
    undated = [(5, None, RETIRED, "e", None), (6, None, RETIRED, "f", None)]
    latest_df = latest_user_answers(
        spark, answered([*tied, *undated, *undated, (7, 1, 99, "g", 1)])
    )
    assert collect_sorted_rows(latest_df, "visit_id", "resp_id", "value") == [
        (1, 2, None),
        (None, 6, "f"),
    ]


def test_task_completion_ignores_blank_answers_and_inactive_questions(spark, answered):
    user_answers = [
        (1, 1, TEXT, "  ", 1),
        (2, 1, RETIRED, "x", 1),
        (3, 2, TEXT, "\t", 1),
    ]
    folder = answered(user_answers, [(1, 1, NUMBER, "4"), (2, 1, NUMBER, "5")])
    assert collect_sorted_rows(jobs.task_completion(spark, folder)) == [
        (1, 1, 2, 1, 1, 0.5),
        (2, 1, 2, 1, 0, 0.5),
    ]


def test_agreement_parses_numbers_and_ignores_case_but_not_accents(spark, answered):
    pairs = [("7", " 07"), ("3", "8"), ("Sí ", "sí"), ("si", "sí"), ("1", None)]
    auto_answers = [
        (n, n, NUMBER, auto_value) for n, (auto_value, _) in enumerate(pairs, 1)
    ]
    user_answers = [
        (n, n, NUMBER, user_value, 1) for n, (_, user_value) in enumerate(pairs, 1)
    ]
    folder = answered(user_answers, [*auto_answers, (0, 1, NUMBER, "99")])
    assert collect_sorted_rows(jobs.auto_user_agreement(spark, folder)) == [
        (NUMBER, 4, 0.5, 2, -2.5, 2.5)
    ]


def test_detection_matching_multiple_products_is_counted_once(spark, answered):
    folder = answered(
        [(1, 1, NUMBER, "5", 1), (2, 2, NUMBER, " 1", 1), (3, 3, NUMBER, "1.0", 1)],
        catalog_entries=[
            {"entry_id": 8, "kind": "library_object", "name": "cola"},
            *(
                {"entry_id": n, "kind": "product", "train_name": "cola"}
                for n in (20, 21)
            ),
        ],
        app_product_questions=[
            {"prod_id": n, "question_id": NUMBER} for n in (20, 20, 21)
        ],
        app_images=[{"img_id": 1, "visit_id": 1, "recognition_id": 4}],
        rec_recognitions=[{"recognition_id": 6, "event_id": 4}],
        rec_inferences=[
            make_detection(n, 6, None, object_id)
            for n, object_id in enumerate([8, 8, 9])
        ],
    )
    assert collect_sorted_rows(jobs.facings_answer_reconciliation(spark, folder)) == [
        (1, NUMBER, 1, "user", 5, 2, 3),
        (2, NUMBER, 2, "user", 1, 0, 1),
    ]


def test_outliers_must_strictly_exceed_ten_deviations(spark, answered):
    values = ["5", "5", "05", "15", "16", "-5", "1234567890", None]
    folder = answered([(n, n, NUMBER, value, 1) for n, value in enumerate(values, 1)])
    assert [
        row[3:]
        for row in collect_sorted_rows(jobs.numeric_answer_outliers(spark, folder))
    ] == [
        ("16", "outlier", 5, 0),
        ("-5", "not_whole", 5, 0),
        ("1234567890", "not_whole", 5, 0),
    ]


def test_revisions_deduplicate_rows_and_treat_null_as_a_value(spark, answered):
    revisions = [
        (9, 1, 50, "a", None),
        (1, 1, 50, None, 1),
        (2, 1, 50, None, 2),
        (3, 1, 50, "A", 2),
    ]
    folder = answered(
        [*revisions, *revisions, (4, 2, TEXT, "x", 1), (4, 2, TEXT, "x", 1)]
    )
    assert collect_sorted_rows(jobs.answer_revisions(spark, folder)) == [
        (1, 50, 4, 2, "a", "A", 86_400)
    ]


def test_store_latest_answers_and_history_break_ties_by_visit(spark, answered):
    answers = [("a", 1), ("a", 2), ("b", 3), ("a", 3), ("untimed", None), (None, 9)]
    folder = answered([(-n, n, TEXT, *answer) for n, answer in enumerate(answers, 1)])
    assert collect_sorted_rows(jobs.store_latest_answers(spark, folder)) == [
        (7, TEXT, 4, "a", "user", noon(3), 5)
    ]
    assert_same_rows(
        jobs.store_answer_history(spark, folder),
        [
            (7, TEXT, 1, "a", 2, noon(1), noon(3)),
            (7, TEXT, 2, "b", 1, noon(3), noon(3)),
            (7, TEXT, 3, "a", 1, noon(3), None),
        ],
    )
