"""Streaming feeds must match the batch result when rows arrive out of order across runs."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from shelfline.registry import JOBS
from shelfline.sources.updatable import UpdatableTable, partition_by_week
from shelfline.streaming import answers, jobs, photos, sessions
from shelfline.streaming.visits import hourly_visit_feed, visit_feed
from tests.support import (
    AGENT,
    LandingZone,
    assert_same_rows,
    at,
    frame,
    read_raw_tables,
    collect_sorted_rows,
    spec_rows,
)

STREAMED_TABLES = {
    "stream_visits": ["app_visits"],
    "stream_hourly_visits": ["app_visits"],
    "stream_image_recognition_match": ["app_images", "rec_recognitions"],
    "stream_shelf_rows": ["rec_inferences", "rec_recognitions"],
    "stream_latest_answers": ["app_responses"],
    "stream_final_responses": ["app_auto_responses", "app_responses", "app_visits"],
    "stream_answer_sessions": ["app_responses", "app_visits"],
}


def split_into_three_deliveries(tables, streamed_names):
    """Pop the streamed tables from ``tables`` and randomly split their rows into three batches."""
    streamed_tables = {table: tables.pop(table) for table in streamed_names}
    for rows in streamed_tables.values():
        random.Random(8).shuffle(rows)
    return [
        {table: rows[offset::3] for table, rows in streamed_tables.items()}
        for offset in range(3)
    ]


def crash_before_commit(spark, job, marts, monkeypatch):
    method_name = "add_missing" if job is jobs.stream_visits else "replace"
    original_write = getattr(UpdatableTable, method_name)

    def write_then_fail(*args):
        original_write(*args)
        raise ConnectionError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpdatableTable, method_name, write_then_fail)
        job(spark, marts)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_feed_handles_out_of_order_rows_restarts_and_batch_replay(
    spark, tiny, tmp_path, monkeypatch, name
):
    tables = read_raw_tables(tiny)
    first, second, third = split_into_three_deliveries(tables, STREAMED_TABLES[name])
    landing_zone = LandingZone(spark, tmp_path, tables | first)
    JOBS[name](spark, landing_zone.marts)
    landing_zone.deliver(**second)
    crash_before_commit(spark, JOBS[name], landing_zone.marts, monkeypatch)
    landing_zone.deliver(**third)
    assert_same_rows(JOBS[name](spark, landing_zone.marts), spec_rows(name, tiny))


def test_each_url_is_emitted_once_and_never_updated(spark, small, tmp_path):
    images = read_raw_tables(small)["app_images"]
    columns = ("original_url", "img_id", "visit_id", "recognition_id", "received_at")
    active_rows = {
        tuple(image[name] for name in columns) for image in images if image["is_active"]
    }
    landing_zone, stored_rows = LandingZone(spark, tmp_path, {}), []
    for delivery in split_into_three_deliveries({"app_images": images}, ["app_images"]):
        landing_zone.deliver(**delivery)
        rows_before, stored_rows = stored_rows, collect_sorted_rows(
            jobs.stream_unique_images(spark, landing_zone.marts)
        )
        assert set(rows_before) <= set(stored_rows) <= active_rows
    urls = {row[0] for row in active_rows}
    assert None in urls
    assert {row[0] for row in stored_rows} == urls
    assert len(stored_rows) == len(urls)


def test_skewed_urls_are_deduplicated_before_shuffle_with_one_state_row_per_url(
    spark, tmp_path
):
    urls = ["placeholder", None] * 1000 + ["a", "b", ""]
    images = [
        {"img_id": img_id, "original_url": url} for img_id, url in enumerate(urls)
    ]
    feed = photos.unique_image_feed(
        LandingZone(spark, tmp_path, {"app_images": images}).marts
    )
    query = feed.launch(feed.writer.trigger(availableNow=True))
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsTotal == feed.read().count() == 5
    assert state.customMetrics["numDroppedDuplicateRows"] < 20


@pytest.mark.parametrize(
    ("make_feed", "columns", "results"),
    [
        (
            visit_feed,
            ["user_id"],
            [[(1,)], [(1,), (2,), (2,)], [(1,), (1,), (2,), (2,)]],
        ),
        (
            hourly_visit_feed,
            ["cedi", "visits"],
            [
                [(None, 1)],
                [(None, 2), (None, 1)],
                [("Norte", 2), ("Norte", 1), ("Norte", 1)],
            ],
        ),
    ],
)
def test_running_visit_feed_picks_up_new_agents_and_stores(
    spark, tmp_path, make_feed, columns, results
):
    def make_visit(visit_id, user_id, hour):
        created_at = at(f"2025-02-01 {hour}:30")
        return {
            "visit_id": visit_id,
            "user_id": user_id,
            "store_id": 7,
            "created_at": created_at,
        }

    deliveries = [
        {"app_visits": [make_visit(1, 1, 10), make_visit(2, 2, 10)]},
        {"app_users": [AGENT | {"user_id": 2}], "app_visits": [make_visit(3, 2, 11)]},
        {
            "app_stores": [{"store_id": 7, "cedi_name": "norte"}],
            "app_visits": [make_visit(4, 1, 12)],
        },
    ]
    landing_zone = LandingZone(spark, tmp_path, {"app_users": [AGENT]})
    feed = make_feed(landing_zone.marts.snapshot())
    query = feed.follow("100 milliseconds")
    try:
        for delivery, expected in zip(deliveries, results):
            landing_zone.deliver(**delivery)
            query.processAllAvailable()
            query.processAllAvailable()
            assert_same_rows(feed.read().select(*columns), expected)
    finally:
        query.stop()


def typed(resp_id, timestamp, visit=1):
    return {
        "resp_id": resp_id,
        "visit_id": visit,
        "question_id": 1,
        "created_at": at(timestamp),
    }


def test_late_answer_merges_sessions_across_week_boundary(spark, tmp_path):
    visits = [{"visit_id": visit, "user_id": 1} for visit in (1, 2)]
    landing_zone = LandingZone(
        spark, tmp_path, {"app_users": [AGENT], "app_visits": visits}
    )
    sunday_answer = typed(1, "2025-03-09 23:20")
    monday_answer = typed(2, "2025-03-10 00:20", visit=2)
    landing_zone.deliver(
        app_responses=[
            typed(0, "2025-03-09 22:49:59.999999"),
            sunday_answer,
            monday_answer,
        ]
    )
    assert jobs.stream_answer_sessions(spark, landing_zone.marts).count() == 3

    landing_zone.deliver(app_responses=[typed(3, "2025-03-09 23:50"), monday_answer])
    assert collect_sorted_rows(jobs.stream_answer_sessions(spark, landing_zone.marts))[
        1:
    ] == [(1, sunday_answer["created_at"], monday_answer["created_at"], 3, 2)]


def test_merged_session_is_recovered_after_crash_between_partition_writes(
    spark, tmp_path, monkeypatch
):
    tables = {"app_users": [AGENT], "app_visits": [{"visit_id": 1, "user_id": 1}]}
    initial_answers = [typed(1, "2025-03-09 23:20"), typed(2, "2025-03-10 00:20")]
    landing_zone = LandingZone(
        spark, tmp_path, tables | {"app_responses": initial_answers}
    )
    jobs.stream_answer_sessions(spark, landing_zone.marts)
    landing_zone.deliver(app_responses=[typed(3, "2025-03-09 23:50")])
    original_replace = UpdatableTable.replace
    monday_filter = "day(session_start) = 10"

    def replace_later_week_then_fail(table, keys, rows):
        if keys.filter(monday_filter).isEmpty():
            return original_replace(table, keys, rows)
        original_replace(table, keys.filter(monday_filter), rows.filter(monday_filter))
        raise ConnectionError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(UpdatableTable, "replace", replace_later_week_then_fail)
        jobs.stream_answer_sessions(spark, landing_zone.marts)
    assert collect_sorted_rows(
        jobs.stream_answer_sessions(spark, landing_zone.marts), "answers"
    ) == [(3,)]


def test_recognition_within_one_hour_retracts_unmatched_row(spark, tmp_path):
    images = [
        {
            "img_id": img_id,
            "recognition_id": event_id,
            "received_at": at("2025-02-01 12:00"),
        }
        for img_id, event_id in [(1, 70), (2, 71), (70, None)]
    ]
    landing_zone = LandingZone(spark, tmp_path, {"app_images": images})
    assert jobs.stream_image_recognition_match(spark, landing_zone.marts).count() == 3

    recognitions = [
        {
            "recognition_id": recognition_id,
            "event_id": event_id,
            "received_at": at(f"2025-02-01 {time}"),
        }
        for recognition_id, event_id, time in [
            (1, 70, "11:00"),
            (2, 70, "13:00"),
            (3, 71, "13:00:00.000001"),
        ]
    ]
    landing_zone.deliver(rec_recognitions=recognitions, app_images=images)
    assert collect_sorted_rows(
        jobs.stream_image_recognition_match(spark, landing_zone.marts)
    ) == [
        (1, 70, 1, -3600),
        (1, 70, 2, 3600),
        (2, 71, None, None),
        (70, None, None, None),
    ]


def test_running_feed_picks_up_new_files(spark, tmp_path):
    landing_zone = LandingZone(
        spark, tmp_path, {"app_responses": [typed(1, "2025-02-01 10:00")]}
    )
    feed = answers.latest_answer_feed(landing_zone.marts)
    query = feed.follow("100 milliseconds")
    try:
        for resp_id, time, latest_id in [(2, "11:00", 2), (3, "09:00", 2)]:
            landing_zone.deliver(app_responses=[typed(resp_id, f"2025-02-01 {time}")])
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted_rows(feed.read(), "resp_id") == [(latest_id,)]
    finally:
        query.stop()


@pytest.mark.parametrize(
    "make_feed", [answers.final_response_feed, sessions.session_feed]
)
def test_running_feed_retains_answers_for_late_arriving_visits(
    spark, tmp_path, make_feed
):
    lookup_tables = {
        "app_users": [AGENT],
        "app_questions": [{"question_id": 1, "task_id": 1}],
        "catalog_entries": [{"entry_id": 1, "kind": "task"}],
    }
    landing_zone = LandingZone(spark, tmp_path, lookup_tables)
    feed = make_feed(landing_zone.marts.snapshot())
    query = feed.follow("100 milliseconds")
    try:
        for delivery, expected_count in [
            ({"app_visits": [{"visit_id": 1, "user_id": 1}]}, 0),
            (
                {
                    "app_responses": [
                        typed(n, f"2025-02-0{n} 10:00", visit=n) for n in (1, 2)
                    ]
                },
                1,
            ),
            ({"app_visits": [{"visit_id": 2, "user_id": 1}]}, 2),
        ]:
            landing_zone.deliver(**delivery)
            query.processAllAvailable()
            query.processAllAvailable()
            assert feed.read().count() == expected_count
    finally:
        query.stop()


def test_late_answer_reads_only_affected_week_partitions(spark, tmp_path):
    weekly_answers = [typed(day, f"2025-01-{day:02} 12:00") for day in range(1, 30, 7)]
    tables = {"app_users": [AGENT], "app_visits": [{"visit_id": 1, "user_id": 1}]}
    marts = LandingZone(
        spark, tmp_path, tables | {"app_responses": weekly_answers}
    ).marts
    assert len(jobs.stream_answer_sessions(spark, marts).inputFiles()) == 5
    table = UpdatableTable(
        marts.warehouse,
        "live_answer_sessions",
        sessions.SESSIONS_SCHEMA,
        partition_by_week("session_start"),
    )
    batch = [(1, at("2025-01-08 12:10")), (1, at("2025-01-29 18:00"))]
    affected_df = sessions.find_affected_sessions(
        table, frame(spark, "user_id bigint, created_at timestamp_ntz", batch)
    )
    assert collect_sorted_rows(affected_df, "session_start") == [
        (at("2025-01-08 12:00"),)
    ]
    scanned_partitions = {path.split("/")[-2] for path in affected_df.inputFiles()}
    assert scanned_partitions == {"week_start=2025-01-06", "week_start=2025-01-27"}
