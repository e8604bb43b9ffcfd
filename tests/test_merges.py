"""Incremental merges must match a full rebuild regardless of arrival order or job failures."""

import os
import random
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from shelfline import Marts, StoredMarts
from shelfline.marts.graph import MART_NAMES
from shelfline.plans import incremental, jobs
from shelfline.plans.merges import (
    IncrementalImages,
    IncrementalRefresh,
    IncrementalResponses,
)
from shelfline.sources.updatable import UpdatableTable
from tests.support import (
    AGENT,
    LandingZone,
    assert_same_rows,
    at,
    make_raw_table,
    read_raw_tables,
    collect_sorted_rows,
    spec_rows,
)

INCREMENTAL_TABLES = (
    "app_visits",
    "app_images",
    "rec_recognitions",
    "rec_inferences",
    "app_auto_responses",
    "app_responses",
)
LOOKUP_TABLES = {
    "app_users": [AGENT],
    "app_questions": [{"question_id": 1, "task_id": 1}],
    "catalog_entries": [{"entry_id": 1, "kind": "task"}],
}


def make_visit_tables(*visit_ids, received="2025-02-01"):
    """Build raw tables with one visit, image, recognition and response per visit ID."""
    id_columns = ("visit_id", "img_id", "recognition_id", "event_id", "resp_id")
    common = {
        "user_id": 1,
        "question_id": 1,
        "is_approved": True,
        "received_at": at(received),
    }
    rows = [
        dict.fromkeys(id_columns, n) | common | {"original_url": str(n)}
        for n in visit_ids
    ]
    return dict.fromkeys(
        ("app_visits", "app_images", "rec_recognitions", "app_responses"), rows
    )


def test_incremental_refresh_matches_rebuild_with_out_of_order_batches(
    spark, tiny, tmp_path
):
    tables = read_raw_tables(tiny)
    batched_tables = {name: tables.pop(name) for name in INCREMENTAL_TABLES}
    for rows in batched_tables.values():
        random.Random(3).shuffle(rows)
    landing = LandingZone(spark, tmp_path, tables)
    marts = landing.marts
    job = IncrementalRefresh(marts)
    states = dict.fromkeys(MART_NAMES, Counter())
    file_sets = set()
    for batch in (0, 1, 2, 1):
        landing.deliver(
            **{name: rows[batch::3] for name, rows in batched_tables.items() if rows}
        )
        report = {name: counts for name, *counts in collect_sorted_rows(job.catch_up())}
        for name in MART_NAMES:
            old, states[name] = states[name], Counter(
                spec_rows(f"mart_{name}", tmp_path)
            )
            new = states[name]
            assert_same_rows(
                StoredMarts(marts.raw, marts.settings)[name], new.elements()
            )
            assert report[name] == [
                new.total(),
                (new - old).total(),
                (old - new).total(),
            ]
        file_sets.add(frozenset(job.tables["products"].table.read().inputFiles()))
        if batch == 2:
            batched_tables = {
                name: batched_tables[name] for name in ("app_images", "app_responses")
            }
    assert len(file_sets) == 1
    assert {tuple(row[2:]) for row in job.catch_up().collect()} == {(0, 0)}
    assert job.tables["visits"].log().count() == states["visits"].total()


def test_merges_late_arriving_row_with_old_received_at(spark, tmp_path):
    landing = LandingZone(
        spark, tmp_path, LOOKUP_TABLES | make_visit_tables(1, received="2025-04-20")
    )
    marts = landing.marts
    merge_jobs = (
        jobs.visits_late_backfill,
        jobs.images_incremental_merge,
        jobs.responses_incremental_merge,
    )
    for job in merge_jobs:
        job(spark, marts)
    landing.deliver(**make_visit_tables(2, received="2025-01-10"))
    visits, images, responses = (job(spark, marts) for job in merge_jobs)
    assert collect_sorted_rows(visits) == [(None, 1, 2, "backfilled")]
    assert (
        collect_sorted_rows(images, "img_id", "change")
        == collect_sorted_rows(responses, "resp_id", "change")
        == [(2, "insert")]
    )


def test_detects_lookup_table_changes_and_rewritten_files(spark, tmp_path):
    landing = LandingZone(
        spark, tmp_path, LOOKUP_TABLES | make_visit_tables(1, 2, 3) | {"app_users": []}
    )
    images = IncrementalImages(landing.marts)
    assert images.catch_up().isEmpty()
    landing.deliver(app_users=[AGENT])
    assert images.catch_up().count() == 3
    compacted = make_raw_table("app_visits", make_visit_tables(1, 3)["app_visits"])
    pq.write_table(compacted, tmp_path / "app_visits.parquet" / "1.parquet")
    assert collect_sorted_rows(images.catch_up(), "old_img_id", "change") == [
        (2, "delete")
    ]
    assert collect_sorted_rows(images.table.read(), "img_id") == [(1,), (3,)]


@pytest.mark.parametrize("applied", [False, True])
def test_failed_merge_recovers_full_change_log_in_new_catalog(
    spark, tmp_path, monkeypatch, applied
):
    landing = LandingZone(
        spark, tmp_path, LOOKUP_TABLES | make_visit_tables(1) | {"rec_recognitions": []}
    )
    jobs.images_incremental_merge(spark, landing.marts)
    landing.deliver(
        **make_visit_tables(2)
        | {"rec_recognitions": make_visit_tables(1)["rec_recognitions"]}
    )
    original_replace = UpdatableTable.replace

    def replace_with_failure(*args):
        if applied:
            original_replace(*args)
        raise ConnectionError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(UpdatableTable, "replace", replace_with_failure)
        jobs.images_incremental_merge(spark, landing.marts)

    namespace = f"{landing.settings.target_namespace}_later"
    restarted_job = IncrementalImages(
        Marts(landing.marts.raw, replace(landing.settings, target_namespace=namespace))
    )
    assert collect_sorted_rows(restarted_job.catch_up(), "img_id", "change") == [
        (1, "update"),
        (2, "insert"),
    ]
    assert_same_rows(restarted_job.table.read(), spec_rows("mart_images", tmp_path))
    assert restarted_job.catch_up().isEmpty()


@pytest.fixture
def history_and_a_late_row(spark, tmp_path):
    """Return a factory that merges ten ID blocks, then lands one row each in blocks 1 and 10."""

    def prepare_job(job_class):
        landing = LandingZone(
            spark, tmp_path, LOOKUP_TABLES | make_visit_tables(*range(0, 160, 2))
        )
        job = job_class(landing.marts)
        job.merge()
        landing.deliver(**make_visit_tables(17, 161))
        return job

    return prepare_job


def get_input_folders(df, table_name):
    return {
        path.split(f"/{table_name}/")[1].split("/")[0]
        for path in df.inputFiles()
        if table_name in path
    }


def test_late_row_merge_reads_only_affected_partition(
    history_and_a_late_row, monkeypatch
):
    job = history_and_a_late_row(IncrementalResponses)
    compared_partitions = []
    original_changed_rows = incremental.changed_rows
    files_before = set(job.table.read().inputFiles())
    monkeypatch.setattr(
        incremental,
        "changed_rows",
        lambda old_df, new_df: compared_partitions.append(
            get_input_folders(old_df, job.table.short_name)
        )
        or original_changed_rows(old_df, new_df),
    )
    job.merge()
    assert compared_partitions == [{"block_of_16=1"}]
    assert files_before <= set(job.table.read().inputFiles())


def test_diff_against_empty_target_adds_no_shuffle(spark, capsys):
    new_df = (
        spark.range(20)
        .selectExpr("id % 4 AS photo", "id % 10 AS label")
        .repartition("photo")
    )
    changes = incremental.changed_rows(new_df.filter("label > 10"), new_df)
    changes.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert collect_sorted_rows(changes) == sorted(
        (n % 4, n % 10, 0, 1) for n in range(20)
    )


def corrupt_raw_file(folder, table_name, batch_id):
    """Zero out a raw file so that reading it fails, preserving its size and timestamps."""
    path = folder / f"{table_name}.parquet" / f"{batch_id}.parquet"
    file_stat = path.stat()
    path.write_bytes(bytes(file_stat.st_size))
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


@pytest.mark.parametrize(
    ("kind", "table", "unread"),
    [
        (IncrementalImages, "app_images", [2, 3, 4]),
        (IncrementalResponses, "app_responses", [3, 4]),
    ],
)
def test_merge_of_late_and_orphan_rows_skips_unrelated_raw_files(
    spark, tmp_path, kind, table, unread
):
    def deliver_with_orphan(*visit_ids):
        tables = make_visit_tables(*visit_ids)
        landing.deliver(
            **tables
            | {
                table: tables[table]
                + make_visit_tables(10**9 + visit_ids[0] % 7)[table]
            }
        )

    landing = LandingZone(spark, tmp_path, LOOKUP_TABLES)
    job = kind(landing.marts)
    for visit_id in (1, 101, 201):
        deliver_with_orphan(visit_id)
    job.merge()
    for batch_id in unread:
        corrupt_raw_file(tmp_path, table, batch_id)
    deliver_with_orphan(2, 301)
    assert collect_sorted_rows(job.merge(), "visit_id") == [(2,), (301,)]
