"""Test Scan and SlicedScan against a pure Python reference, with nulls, ties and a hot key."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, spark_partition_id, when

from shelfline.operators import measures, scans
from shelfline.operators.hot_keys import split_hot_groups, compute_partition_count
from shelfline.operators.picks import first_per_key, last_per_key, top_per_key
from shelfline.operators.runs import run_length_encode
from tests.support import assert_same_rows, frame, collect_sorted_rows

SCHEMA = "key bigint, id bigint, value bigint"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    keys = [0] * 150 + [None] * 60 + [rng.randrange(1, 40) for _ in range(90)]
    values = [None, None, *range(-3, 12, 2)]
    return [(key, row_id, rng.choice(values)) for row_id, key in enumerate(keys)]


@pytest.fixture(params=["whole", "sliced", "sliced with hot histograms"])
def scan(request):
    if "hot" in request.param:
        request.getfixturevalue("hot_groups")
    return scans.Scan() if request.param == "whole" else scans.SlicedScan(tasks=16)


def group_by_key(rows):
    keys = {key for key, _, _ in rows}
    return [[row for row in rows if row[0] == key] for key in keys]


def max_or_none(values):
    return max((value for value in values if value is not None), default=None)


def test_window_measures(spark, rows, scan):
    window_measures = {
        "previous": measures.previous("value"),
        "following": measures.following("value"),
        "position": measures.position(),
        "positives": measures.running_count(col("value") > 0),
        "peak": measures.running_max("value"),
        "peak_before": measures.running_max("value", inclusive=False),
        "id_sum": measures.group_sum("id"),
    }
    expected = []
    for group in group_by_key(rows):
        values = [value for _, _, value in group]
        for index, row in enumerate(group):
            prefix = values[: index + 1]
            lag_and_lead = [None, *values][index], [*values, None][index + 1]
            counts = index + 1, sum(value is not None and value > 0 for value in prefix)
            running_maxes = max_or_none(prefix), max_or_none(prefix[:-1])
            expected.append(
                (
                    *row,
                    *lag_and_lead,
                    *counts,
                    *running_maxes,
                    sum(row[1] for row in group),
                )
            )
    assert_same_rows(
        scan(frame(spark, SCHEMA, rows), ["key"], ["id"], window_measures), expected
    )


def test_group_aggregates_and_row_numbers(spark, rows, scan):
    expected = []
    for group in group_by_key(rows):
        group_max = max_or_none(value for _, _, value in group)
        sorted_rows = sorted(
            group, key=lambda row: (row[2] is not None, row[2], row[1])
        )
        expected += [
            (*row, group_max, row_number)
            for row_number, row in enumerate(sorted_rows, 1)
        ]
    with_max_df = scan.totals(frame(spark, SCHEMA, rows), ["key"], top=F.max("value"))
    assert_same_rows(
        scan.number(with_max_df, ["key"], ["value", "id"], "number"), expected
    )


def test_lower_median(spark, rows, scan):
    expected = []
    for group in group_by_key(rows):
        values = sorted(value for _, _, value in group if value is not None)
        expected += [
            (*row, values[(len(values) - 1) // 2] if values else None) for row in group
        ]
    df = frame(spark, "key bigint, id bigint, value double", rows)
    assert_same_rows(scan.lower_median(df, ["key"], "value", "median"), expected)


def test_clusters_by_gap_threshold(spark, scan):
    values = [None, None, 1, 3, 5, 8, 8, 10, 13, float("inf"), float("inf")]
    rows = [(None, row_id, value) for row_id, value in enumerate(values)]
    df = frame(spark, "key bigint, id bigint, value double", rows)
    result = scan.cluster(df, ["key"], ["value", "id"], lit(2), "n")
    assert [n for _, n in collect_sorted_rows(result, "id", "n")] == [
        0,
        1,
        2,
        2,
        2,
        3,
        3,
        3,
        4,
        5,
        6,
    ]


def test_run_length_encode(spark, rows, scan):
    rows = [
        (key, row_id, 5 if 20 < row_id < 120 else value) for key, row_id, value in rows
    ]
    expected = []
    for group in group_by_key(rows):
        runs = [
            list(run)
            for _, run in groupby(group, lambda r: r if r[2] is None else r[2])
        ]
        start_ids = [run[0][1] for run in runs] + [None]
        expected += [
            (
                run[0][0],
                run[0][2],
                index + 1,
                len(run),
                start_ids[index],
                start_ids[index + 1],
            )
            for index, run in enumerate(runs)
        ]
    result = run_length_encode(
        frame(spark, SCHEMA, rows), scan, ["key"], ["id"], "value"
    )
    assert_same_rows(result, expected)


def test_split_hot_groups_preserves_all_rows(spark, rows):
    regular_df, hot_df = split_hot_groups(frame(spark, SCHEMA, rows), ["key"], limit=50)
    assert collect_sorted_rows(hot_df.select("key").distinct()) == [(0,), (None,)]
    assert_same_rows(regular_df.union(hot_df), rows)


def test_scan_splits_hot_group_across_partitions(spark):
    df = spark.range(900_000).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 999)
    )
    scanned_df = scans.scan_groups(df, ["key"], ["id"], {"n": measures.position()})
    hot_df = scanned_df.withColumn("task", spark_partition_id()).filter("key IS NULL")
    mismatch_count = count_if(col("n") != col("id") / 3 + 1)
    task_stats = (
        hot_df.groupBy("task")
        .agg(count("*").alias("rows"), mismatch_count.alias("wrong"))
        .collect()
    )
    assert sum(task.rows for task in task_stats) == 300_000
    assert not any(task.wrong for task in task_stats)
    assert max(task.rows for task in task_stats) < 200_000


def test_partition_size_is_bounded_regardless_of_shuffle_partitions(spark):
    assert [
        compute_partition_count(spark, row_count, 1000)
        for row_count in (0, 2500, 10**5, 10**9)
    ] == [1, 3, 8, 5000]


def test_per_key_selection_sorts_nulls_first(spark):
    df = frame(
        spark, SCHEMA, [(None, 1, 5), (None, 2, None), (None, 3, 5), (7, 4, None)]
    )
    order_by = ["value", "id"]
    assert collect_sorted_rows(first_per_key(df, ["key"], order_by), "id") == [
        (2,),
        (4,),
    ]
    assert collect_sorted_rows(last_per_key(df, ["key"], order_by), "id") == [
        (3,),
        (4,),
    ]
    top_two = top_per_key(df, ["key"], order_by, 2, "n")
    assert collect_sorted_rows(top_two, "id", "n") == [(1, 2), (2, 1), (4, 1)]
