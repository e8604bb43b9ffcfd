"""Test physical plan properties that matter when tables are too large to broadcast."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from shelfline.marts.graph import open_marts
from shelfline.operators import hot_keys
from shelfline.operators.hot_keys import join_copartitioned
from shelfline.operators.joins import lookup
from shelfline.registry import JOBS
from shelfline.session import spark_settings
from shelfline.shelves import planogram
from shelfline.shelves.planogram import extract_photo_features
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with spark_settings(spark, settings):
        yield explain


def test_detections_are_shuffled_once_for_placement_and_join(spark, tiny, plan_of):
    plan = plan_of(open_marts(spark, tiny).recognitions)
    assert plan.count("Exchange") == plan.count("FileScan") == 2
    assert plan.count("Sort [") == 3


def test_responses_push_down_visit_id_ranges(spark, tiny, plan_of):
    visits = spark.range(100, 200).union(spark.range(10**9, 10**9 + 1)).toDF("visit_id")
    plan = plan_of(open_marts(spark, tiny).of_visits(visits).responses)
    for low, high in [(100, 199), (10**9, 10**9)]:
        assert (
            plan.count(f"OrEqual(visit_id,{low}),LessThanOrEqual(visit_id,{high})") == 3
        )


def test_evidence_uses_precomputed_visits_and_deduplicated_urls(spark, tiny, plan_of):
    plan = plan_of(JOBS["visit_evidence"](spark, tiny))
    assert "app_visits" not in plan and "original_url" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "photo_row_tolerance",
        "levelled_shelf_rows",
        "shelf_row_layouts",
        "shelf_product_blocks",
        "shelf_empty_gaps",
        "detection_overlap_suppression",
    ],
)
def test_photo_analysis_parses_and_shuffles_once(spark, tiny, plan_of, name):
    plan = plan_of(JOBS[name](spark, tiny))
    assert plan.count("from_json") == plan.count("Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_photo_features_join_visits_without_extra_shuffle(spark, tiny, plan_of):
    marts = open_marts(spark, tiny)
    plan = plan_of(
        extract_photo_features(
            marts.detections, marts.photos, marts.stores, marts.settings
        )
    )
    assert plan.count("Exchange") == plan.count("FileScan") == 2


def test_partition_count_scales_with_detection_count(spark, small, monkeypatch):
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", 1000)
    marts = open_marts(spark, small)
    with spark_settings(spark, {hot_keys.MAX_GROUP_ROWS_SETTING: "10000"}):
        features = extract_photo_features(
            marts.detections, marts.photos, marts.stores, marts.settings
        )
    num_partitions = features.select(spark_partition_id()).distinct().count()
    assert num_partitions >= 0.8 * marts.detections.count() / 1000 > 16


def test_compliance_materializes_features_with_bounded_partition_size(
    spark, small, monkeypatch
):
    materialized = []
    original_materialize = planogram.materialize
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(
        planogram,
        "materialize",
        lambda df: materialized.append(original_materialize(df)) or materialized[-1],
    )
    with spark_settings(spark, {hot_keys.MAX_GROUP_ROWS_SETTING: "10000"}):
        JOBS["inferred_planogram_compliance"](spark, small)
    assert (
        len(materialized[0].inputFiles())
        >= 0.8 * open_marts(spark, small).detections.count() / 1000
    )


def test_compliance_sets_partition_count_for_feature_scoring(
    spark, tiny, plan_of, monkeypatch
):
    expected = collect_sorted_rows(JOBS["inferred_planogram_compliance"](spark, tiny))
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(hot_keys, "MAX_COMMON_KEYS", 1000)
    scored_df = JOBS["inferred_planogram_compliance"](spark, tiny)
    shuffles = [
        line for line in plan_of(scored_df).splitlines() if "Exchange hashpart" in line
    ]
    assert all("REPARTITION_BY_NUM" in line or "(visit_id" in line for line in shuffles)
    assert_same_rows(scored_df, expected)


@pytest.mark.parametrize("size", [20_000, 80_000])
def test_join_skewed_bounds_partition_size_with_hot_key(spark, monkeypatch, size):
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(hot_keys, "MAX_COMMON_KEYS", 100)
    join_keys = ["kind", "item"]
    df = spark.range(0, size, 1, size // 1000).selectExpr(
        "id", "nullif(id % 3, 0) AS kind", "if(id % 2 = 0, -1, id div 12) AS item"
    )
    counts = df.groupBy(*join_keys).count()
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = hot_keys.join_skewed(df, counts, join_keys, "count")
        partition_sizes = (
            joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        assert partition_sizes.select(F.max("count")).first()[0] < 1500
    expected = lookup(df, counts, join_keys, nulls_match=True)
    assert collect_sorted_rows(joined_df, *expected.columns) == collect_sorted_rows(
        expected
    )


def test_share_of_shelf_prunes_columns_and_pushes_down_filters(spark, tiny, plan_of):
    plan = plan_of(JOBS["share_of_shelf"](spark, tiny))
    assert "bounding_box" not in plan and "subscene_type" not in plan
    assert "SortAggregate" not in plan
    assert "EqualTo(is_active,true)" in plan and "EqualTo(role,2)" in plan


def test_review_queue_applies_window_group_limit_before_shuffle(spark, tiny, plan_of):
    assert "row_number(), 20, Partial" in plan_of(
        JOBS["detection_review_queue"](spark, tiny)
    )


@pytest.mark.parametrize(
    "name",
    [
        "overlapping_visits",
        "route_weekly_coverage",
        "rolling_store_coverage",
        "product_distribution",
        "store_scorecard",
    ],
)
def test_pairwise_and_grid_reports_avoid_cross_joins(spark, tiny, plan_of, name):
    plan = plan_of(JOBS[name](spark, tiny))
    assert "Cartesian" not in plan and "Broadcast" not in plan


def test_lookup_against_aggregate_uses_aqe_skew_join(spark, plan_of):
    settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "64",
    }
    df = spark.range(0, 90_000, 1, 8).withColumn(
        "key", when(col("id") % 3 > 0, col("id"))
    )
    with spark_settings(spark, settings):
        joined_df = lookup(df, df.groupBy("key").count(), "key")
        result = joined_df.groupBy("key").agg(F.sum(col("id") * col("count")))
        result.collect()
        assert "skew=true" in plan_of(result)


@pytest.mark.parametrize("copies, shuffles", [(3, 2), (4, 3)])
def test_join_copartitioned_avoids_reshuffle_unless_right_side_has_hot_key(
    spark, plan_of, hot_groups, copies, shuffles
):
    left_df = spark.range(50).groupBy((col("id") % 10).alias("key")).count()
    right_df = spark.range(5 * copies).select((col("id") % 5).alias("key"))
    joined_df = join_copartitioned(left_df, right_df, ["key"])
    assert plan_of(joined_df).count("Exchange") == shuffles
    assert joined_df.count() == 5 * copies
