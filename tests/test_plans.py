"""Test full refreshes, merges and backfills by inspecting the resulting catalog tables."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from shelfline import Marts, StoredMarts, refresh
from shelfline.assortment.jobs import share_of_shelf
from shelfline.marts.graph import MART_NAMES, open_marts
from shelfline.plans import jobs
from shelfline.plans.merges import (
    IncrementalImages,
    IncrementalResponses,
    IncrementalVisits,
)
from shelfline.sources.raw import CatalogTables, ReplicaTables
from shelfline.sources.schemas import RAW_SCHEMAS
from shelfline.streaming.jobs import stream_visits
from tests.support import (
    AGENT,
    CUTOFF,
    LandingZone,
    assert_same_rows,
    at,
    collect_sorted_rows,
    spec_rows,
)

LATE_ARRIVAL = {"received_at": at("2025-04-02")}


def open_sandbox_marts(spark, folder):
    return open_marts(spark, folder).in_sandbox()


def assert_refreshed(warehouse, folder):
    for name in MART_NAMES:
        assert_same_rows(warehouse.read(name), spec_rows(f"mart_{name}", folder))


def test_refresh_overwrites_existing_tables(spark, tiny):
    marts = open_sandbox_marts(spark, tiny)
    marts.warehouse.overwrite("visits", spark.range(5))
    summary = jobs.refresh_all_marts(spark, marts)
    assert_refreshed(marts.warehouse, tiny)
    expected = [
        (name, len(spec_rows(f"mart_{name}", tiny)), ",".join(marts[name].columns))
        for name in MART_NAMES
    ]
    assert_same_rows(summary, expected)
    stored = StoredMarts(marts.raw, marts.settings)
    assert_same_rows(share_of_shelf(spark, stored), spec_rows("share_of_shelf", tiny))


def test_raw_tables_are_read_from_the_catalog_by_configured_names(spark, tiny):
    landing = open_sandbox_marts(spark, tiny)
    target = open_sandbox_marts(spark, tiny)
    for table in RAW_SCHEMAS:
        landing.warehouse.overwrite(
            table.replace("app_users", "staff"), landing.raw[table]
        )
    namespace = landing.settings.target_namespace
    settings = replace(
        target.settings,
        app_namespace=namespace,
        recognition_namespace=f"spark_catalog.{namespace}",
        raw_names={"app_users": f"{namespace}.staff"},
    )
    assert refresh(spark, settings) == [
        target.warehouse.full_name(name) for name in MART_NAMES
    ]
    assert_refreshed(target.warehouse, tiny)
    streamed_df = stream_visits(spark, Marts(CatalogTables(spark, settings), settings))
    assert_same_rows(streamed_df, spec_rows("mart_visits", tiny))


def test_refresh_from_database_replicas(spark, tiny):
    app_replica, rec_replica, target = (
        open_sandbox_marts(spark, tiny) for _ in range(3)
    )

    def select_catalog_entries(kind, *columns):
        entries = app_replica.raw["catalog_entries"].filter(col("kind") == kind)
        return entries.select(["entry_id", "name", "train_name"][: len(columns)]).toDF(
            *columns
        )

    tables = {
        name: app_replica.raw[name] for name in RAW_SCHEMAS if name != "catalog_entries"
    }
    tables["app_automatic_responses"] = tables.pop("app_auto_responses")
    tables["app_products_questions"] = tables.pop("app_product_questions")
    tables["app_tasks"] = select_catalog_entries("task", "task_id", "task_name")
    tables["app_products"] = select_catalog_entries(
        "product", "prod_id", "display_name", "train_name"
    )
    tables["rec_library_objects"] = select_catalog_entries(
        "library_object", "library_object_id", "name"
    )
    for name, df in tables.items():
        replica = app_replica if name.startswith("app_") else rec_replica
        replica.warehouse.overwrite(name[4:], df.drop("received_at"))
    settings = replace(
        target.settings,
        app_namespace=app_replica.settings.target_namespace,
        recognition_namespace=rec_replica.settings.target_namespace,
    )
    refresh(spark, settings, ReplicaTables(spark, settings))
    assert_refreshed(target.warehouse, tiny)


def test_interrupted_refresh_completes_after_restart(spark, tiny):
    expected = []
    for name in MART_NAMES:
        old_count = len(spec_rows(f"mart_{name}", tiny, received_before=CUTOFF))
        new_count = len(spec_rows(f"mart_{name}", tiny))
        expected.append(
            (
                name,
                old_count,
                new_count if name in MART_NAMES[:4] else old_count,
                new_count,
            )
        )
    assert_same_rows(jobs.refresh_restart_after_stop(spark, tiny), expected)


def test_restart_with_same_run_id_writes_only_unfinished_marts(spark, tiny):
    marts = open_sandbox_marts(spark, tiny)
    names = [marts.warehouse.full_name(name) for name in MART_NAMES]

    def fail_after_images(table_name):
        if table_name.endswith(".images"):
            raise ConnectionError("made-up failure")

    with pytest.raises(ConnectionError):
        refresh(
            spark,
            marts.settings,
            marts.raw,
            run_id="monday",
            on_written=fail_after_images,
        )
    assert refresh(spark, marts.settings, marts.raw, run_id="monday") == names[-2:]
    assert_refreshed(marts.warehouse, tiny)
    marts.warehouse.overwrite("users", spark.range(1))
    assert refresh(spark, marts.settings, marts.raw, run_id="monday") == [names[1]]


def test_overwrite_replaces_mart_schema(spark, small):
    stores = spec_rows("mart_stores", small)
    expected = [
        (
            name,
            index + 1,
            dtype,
            len(stores),
            sum(row[index] is not None for row in stores),
        )
        for index, (name, dtype) in enumerate(open_marts(spark, small).stores.dtypes)
    ]
    assert_same_rows(jobs.mart_schema_replacement(spark, small), expected)


def test_failed_overwrite_preserves_data_and_retry_succeeds(spark, small):
    agg_exprs = (
        "count(DISTINCT recognition_id), count(DISTINCT recognition_id || shelf_row)"
    )
    pre_cutoff_query = (
        f"SELECT recognition_id FROM rec_recognitions WHERE received_at < '{CUTOFF}'"
    )
    [old], [new] = (
        spec_rows(
            "mart_recognitions",
            small,
            f"count(*), {agg_exprs}, max(inference_id)",
            predicate,
        )
        for predicate in (f"recognition_id IN ({pre_cutoff_query})", "true")
    )
    expected = [("before", *old), ("after_failure", *old), ("after_retry", *new)]
    assert_same_rows(jobs.mart_atomic_overwrite(spark, small), expected)


def test_response_merge_logs_each_change_exactly_once(spark, small):
    def get_snapshot(**filters):
        return {
            (r[0], r[6], r[3]): r for r in spec_rows("mart_responses", small, **filters)
        }

    old = get_snapshot(received_before=CUTOFF)
    new = get_snapshot()
    null_row = [None] * 12
    expected = []
    for key in old.keys() | new.keys():
        old_row = old.get(key, null_row)
        new_row = new.get(key, null_row)
        change = (
            "insert"
            if old_row is null_row
            else "delete" if new_row is null_row else "update"
        )
        if old_row != new_row:
            expected.append(
                (*key, change, old_row[9], new_row[9], old_row[10], new_row[10])
            )
    assert {row[3] for row in expected} == {"insert", "update", "delete"}

    marts = open_sandbox_marts(spark, small)
    assert_same_rows(jobs.responses_incremental_merge(spark, marts), expected)
    assert jobs.responses_incremental_merge(spark, marts).isEmpty()
    assert_same_rows(IncrementalResponses(marts).table.read(), new.values())


def test_image_merge_logs_each_change_exactly_once(spark, small):
    old = {
        row[2]: row for row in spec_rows("mart_images", small, received_before=CUTOFF)
    }
    new = spec_rows("mart_images", small)
    expected = [
        (
            row[0],
            row[2],
            "update" if old_row else "insert",
            old_row and old_row[0],
            *row[-2:],
        )
        for row in new
        if (old_row := old.get(row[2])) != row
    ]
    marts = open_sandbox_marts(spark, small)
    assert_same_rows(jobs.images_incremental_merge(spark, marts), expected)
    assert jobs.images_incremental_merge(spark, marts).isEmpty()
    assert_same_rows(IncrementalImages(marts).table.read(), new)


def test_late_visit_and_late_recognition_update_images(spark, raw_folder):
    folder = raw_folder(
        app_users=[AGENT],
        app_visits=[
            {"visit_id": 1, "user_id": 1} | LATE_ARRIVAL,
            {"visit_id": 2, "user_id": 1},
        ],
        app_images=[
            {"img_id": 1, "visit_id": 1, "original_url": None},
            {"img_id": 2, "visit_id": 2, "original_url": None},
            {"img_id": 3, "visit_id": 2, "original_url": "a", "recognition_id": 70},
            {"img_id": 4, "visit_id": 2, "original_url": "b"},
            {"img_id": 5, "visit_id": 2, "original_url": "b"} | LATE_ARRIVAL,
        ],
        rec_recognitions=[
            {"recognition_id": 9, "event_id": 70, "labeled_image_path": "x"}
            | LATE_ARRIVAL
        ],
    )
    assert collect_sorted_rows(jobs.images_incremental_merge(spark, folder)) == [
        (1, None, "update", 2, None, None),
        (3, "a", "update", 3, "x", None),
    ]


def test_image_merge_rewrites_only_affected_partitions(spark, tmp_path):
    def make_image(img_id, url):
        return {"img_id": img_id, "visit_id": 1, "original_url": str(url)}

    initial_rows = [make_image(img_id, img_id) for img_id in (20, 21, 40, 41)]
    late_rows = [
        make_image(1, 20) | LATE_ARRIVAL,
        make_image(50, 40) | LATE_ARRIVAL,
        make_image(51, 51) | LATE_ARRIVAL,
    ]
    tables = {"app_users": [AGENT], "app_visits": [{"visit_id": 1, "user_id": 1}]}
    images = IncrementalImages(
        LandingZone(
            spark, tmp_path, tables | {"app_images": initial_rows + late_rows}
        ).marts
    )
    images.load(CUTOFF)
    files_before = set(images.table.read().inputFiles())
    images.catch_up()
    [unchanged_file] = files_before & set(images.table.read().inputFiles())
    assert collect_sorted_rows(spark.read.parquet(unchanged_file), "img_id") == [
        (40,),
        (41,),
    ]
    assert collect_sorted_rows(images.table.read(), "img_id") == [
        (1,),
        (21,),
        (40,),
        (41,),
        (51,),
    ]


def test_backfill_writes_only_date_partitions_with_new_rows(spark, small):
    marts = open_sandbox_marts(spark, small)
    visits = IncrementalVisits(marts)
    visits.load(CUTOFF)
    table = visits.table
    files_before = set(table.read().inputFiles())

    report = (
        jobs.visits_late_backfill(spark, marts)
        .filter("status != 'untouched'")
        .collect()
    )
    files_after = set(table.read().inputFiles())
    assert files_before < files_after
    backfilled_partitions = {
        f"visit_date={row.visit_date or '__HIVE_DEFAULT_PARTITION__'}" for row in report
    }
    assert {
        path.split("/")[-2] for path in files_after - files_before
    } == backfilled_partitions

    assert (
        jobs.visits_late_backfill(spark, marts)
        .filter("status != 'untouched'")
        .isEmpty()
    )
    assert visits.merge().isEmpty()
    assert set(table.read().inputFiles()) == files_after
    assert_same_rows(table.read(), spec_rows("mart_visits", small))
