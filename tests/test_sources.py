from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from shelfline import Marts, Settings
from shelfline.audits.jobs import raw_schema_validation
from shelfline.marts.graph import open_marts
from shelfline.marts.jobs import mart_visits
from shelfline.sources.raw import CatalogTables, FolderTables, SchemaError
from shelfline.sources.scratch import materialize, scratch_scope, shared_folder
from shelfline.sources.updatable import UpdatableTable, partition_by_id_block
from shelfline.sources.warehouse import Warehouse
from tests.support import (
    AGENT,
    LandingZone,
    frame,
    make_raw_table,
    collect_sorted_rows,
    write_raw_tables,
)

SCHEMA = "id bigint, note string"
SMALL_BLOCK_SETTINGS = Settings(ids_per_block=10)


@pytest.fixture
def warehouse(spark, tiny):
    return open_marts(spark, tiny).in_sandbox().warehouse


def notes_table(warehouse):
    return UpdatableTable(
        warehouse, "notes", SCHEMA, partition_by_id_block("id", SMALL_BLOCK_SETTINGS)
    )


@pytest.fixture
def notes(spark, warehouse):
    table = notes_table(warehouse)
    table.overwrite(
        frame(spark, SCHEMA, [(None, "n"), (1, "a"), (2, "b"), (11, "c"), (21, "d")])
    )
    return table


def files(table):
    return set(table.read().inputFiles())


def test_schema_error_reports_table_and_column(spark, raw_folder):
    folder = raw_folder()
    users = make_raw_table("app_users", [AGENT]).drop_columns("fullname")
    users = users.set_column(2, "role", users["role"].cast("string"))
    pq.write_table(users, f"{folder}/app_users.parquet")
    with pytest.raises(
        SchemaError, match=r"app_users\.fullname.*missing.*app_users\.role.*string"
    ):
        raw_schema_validation(spark, folder)


def test_profile_counts_nulls_and_blanks(spark, raw_folder):
    names = [None, "", "  ", "\t", "Ana"]
    users = [
        {"user_id": user_id, "fullname": name} for user_id, name in enumerate(names)
    ]
    profile = collect_sorted_rows(
        raw_schema_validation(spark, raw_folder(app_users=users))
    )
    assert ("app_users", "fullname", "string", 5, 1, 2) in profile
    assert ("app_users", "role", "int", 5, 5, 0) in profile
    assert ("app_visits", "created_at", "timestamp_ntz", 0, 0, 0) in profile


def test_folder_name_can_contain_glob_characters(spark, tmp_path):
    folder = tmp_path / "export [1] {a,b}"
    folder.mkdir()
    raw_tables = FolderTables(spark, write_raw_tables(folder, {"app_users": [AGENT]}))
    assert raw_tables["app_users"].count() == 1


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    paths_before = set(Path(shared_folder(spark)).iterdir())
    with scratch_scope(spark):
        assert materialize(spark.range(2)).count() == 2
    assert set(Path(shared_folder(spark)).iterdir()) == paths_before
    assert outer_df.count() == 3


def test_marts_remain_readable_after_scratch_cleanup(spark, tiny):
    marts = open_marts(spark, tiny)
    with scratch_scope(spark):
        row_count = marts.shelf_facts.count()
    assert marts.shelf_facts.count() == row_count


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_overwrite_replaces_schema_unless_disabled(spark, warehouse):
    full_name = warehouse.overwrite("t", spark.range(3))
    assert full_name == f"{warehouse.settings.target_namespace}.t"
    wider_df = frame(spark, SCHEMA, [(7, "x")])
    with pytest.raises(SchemaError):
        warehouse.overwrite("t", wider_df, replace_schema=False)
    assert spark.table(full_name).count() == 3
    warehouse.overwrite("t", spark.range(1), replace_schema=False)
    assert spark.table(full_name).count() == 1
    assert collect_sorted_rows(warehouse.publish("t", wider_df)) == [(7, "x")]


def test_overwrite_is_not_blocked_by_orphan_files(spark, warehouse):
    spark.range(5).write.parquet(warehouse.location("t"))
    assert warehouse.publish("t", spark.range(2)).count() == 2


def test_replace_rewrites_only_affected_partitions(spark, notes):
    unaffected_files = {path for path in files(notes) if "=2/" in path}
    keys_df = frame(spark, "id bigint", [(None,), (1,), (11,), (35,)])
    updates_df = frame(spark, SCHEMA, [(1, "A"), (35, "new")])
    for _ in range(2):
        notes.replace(keys_df, updates_df)
        assert collect_sorted_rows(notes.read()) == [
            (1, "A"),
            (2, "b"),
            (21, "d"),
            (35, "new"),
        ]
    assert unaffected_files and unaffected_files <= files(notes)


def test_add_missing_preserves_existing_rows_and_files(spark, notes):
    files_before = files(notes)
    for _ in range(2):
        notes.add_missing(frame(spark, SCHEMA, [(1, "again"), (3, "new")]), ["id"])
    assert collect_sorted_rows(notes.read().filter("id < 10")) == [
        (1, "a"),
        (2, "b"),
        (3, "new"),
    ]
    assert files_before < files(notes)


def local(location):
    return Path(location.removeprefix("file:"))


def inject_failure(df):
    return df.withColumn(
        "id", when(col("id") != 11, col("id")).otherwise(raise_error("boom"))
    )


def test_failed_replace_leaves_all_partitions_unchanged(spark, notes):
    rows_before = collect_sorted_rows(notes.read())
    updates_df = spark.range(1, 12, 10).withColumn("note", lit("new"))
    with pytest.raises(Exception, match="boom"):
        notes.replace(updates_df.select("id"), inject_failure(updates_df))
    assert collect_sorted_rows(notes.read()) == rows_before


def test_staged_partition_is_recovered_after_interrupted_swap(warehouse, notes):
    # Simulate the state left by a writer that crashed during a partition swap.
    rows_before = collect_sorted_rows(notes.read())
    table_dir = local(warehouse.location("notes"))
    staging_dir = table_dir / ".spark-staging-1"
    staging_dir.mkdir()
    (staging_dir / "_SUCCESS").touch()
    (table_dir / "block_of_10=1").rename(staging_dir / "block_of_10=1")
    assert collect_sorted_rows(notes_table(warehouse).read()) == rows_before


def test_id_block_partitions_do_not_wrap_around(spark, notes):
    large_ids_df = frame(spark, SCHEMA, [(10 * 2**20 + 1, "far"), (2**63 - 1, "last")])
    notes.add_missing(large_ids_df, ["id"])
    assert collect_sorted_rows(notes.near(large_ids_df)) == collect_sorted_rows(
        large_ids_df
    )


def test_failed_overwrite_preserves_table_and_retry_removes_orphan_files(
    spark, warehouse
):
    warehouse.overwrite("t", spark.range(3))
    with pytest.raises(Exception, match="boom"):
        warehouse.overwrite("t", inject_failure(spark.range(0, 20, 1, 1)))
    assert collect_sorted_rows(warehouse.read("t")) == [(0,), (1,), (2,)]
    for row_count in (5, 0, 2):
        published_df = warehouse.publish("t", spark.range(row_count))
        assert published_df.count() == row_count
        files_on_disk = set(local(warehouse.settings.target_location).rglob("part-*"))
        assert files_on_disk == set(map(local, published_df.inputFiles()))


def test_runs_on_raw_folder_share_output_location_outside_scratch(spark, tiny):
    first_file, second_file = (
        local(mart_visits(spark, tiny).inputFiles()[0]) for _ in range(2)
    )
    assert first_file.parent == second_file.parent and not first_file.exists()
    assert not second_file.is_relative_to(shared_folder(spark))


@pytest.mark.parametrize("through_catalog", [False, True])
def test_reused_marts_pick_up_new_files(spark, tmp_path, through_catalog):
    visits = [{"visit_id": visit_id, "user_id": 1} for visit_id in (1, 2)]
    landing_zone = LandingZone(
        spark, tmp_path, {"app_users": [AGENT], "app_visits": visits[:1]}
    )
    marts = landing_zone.marts
    if through_catalog:
        full_names = {
            name: marts.warehouse.full_name(name)
            for name in ("app_users", "app_visits")
        }
        for table, name in full_names.items():
            spark.catalog.createTable(name, str(tmp_path / f"{table}.parquet"))
        marts = Marts(
            CatalogTables(spark, Settings(raw_names=full_names)), marts.settings
        )
    assert mart_visits(spark, marts).count() == marts.visits.count() == 1
    landing_zone.deliver(app_visits=visits[1:])
    assert mart_visits(spark, marts).count() == marts.visits.count() == 2


def test_existing_table_is_discovered_without_catalog_entry(spark, warehouse, notes):
    namespace = f"{warehouse.settings.target_namespace}_later"
    new_warehouse = Warehouse(
        spark, replace(warehouse.settings, target_namespace=namespace)
    )
    assert collect_sorted_rows(
        notes_table(new_warehouse).read()
    ) == collect_sorted_rows(notes.read())
    warehouse.overwrite("t", spark.range(3), run_id="monday")
    assert (new_warehouse.read("t").count(), new_warehouse.written_by("t")) == (
        3,
        "monday",
    )
