"""Resilience drills for the refresh: interruption, write failure and schema change."""

import uuid
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, raise_error, when

from shelfline.audits.raw_tables import profile_columns
from shelfline.marts.graph import Marts
from shelfline.marts.recognitions import PHOTO_KEY, clean_recognitions
from shelfline.operators.joins import semi_join, union_by_name
from shelfline.plans.refresh import describe_stored_marts, refresh
from shelfline.sources.scratch import materialize

_INJECTED_FAULT_MESSAGE = "planned fault in the middle of a write"


class SimulatedInterruption(Exception):
    """Raised to interrupt a refresh between two writes."""


def simulate_restart(marts: Marts, stop_after: str) -> DataFrame:
    """Interrupt a refresh after the mart ``stop_after`` is written, then restart it.

    The target tables are first loaded as of the cutoff. Returns each table's row count before the
    refresh, at the interruption and after the restart.
    """

    def get_row_counts(alias: str) -> DataFrame:
        stored = describe_stored_marts(marts.warehouse)
        return materialize(stored.select("table_name", col("row_count").alias(alias)))

    def maybe_interrupt(table_name: str) -> None:
        if table_name == marts.warehouse.full_name(stop_after):
            raise SimulatedInterruption(table_name)

    refresh(marts.spark, marts.settings, marts.raw.as_of(marts.settings.cutoff))
    counts_before = get_row_counts("rows_before")
    run_id = uuid.uuid4().hex
    with suppress(SimulatedInterruption):
        refresh(
            marts.spark,
            marts.settings,
            marts.raw,
            run_id=run_id,
            on_written=maybe_interrupt,
        )
    counts_at_stop = get_row_counts("rows_at_stop")
    refresh(marts.spark, marts.settings, marts.raw, run_id=run_id)
    return counts_before.join(counts_at_stop, "table_name").join(
        get_row_counts("rows_after"), "table_name"
    )


def simulate_schema_change(marts: Marts) -> DataFrame:
    """Overwrite a table of raw stores with the store mart and profile the resulting columns."""
    marts.warehouse.overwrite("stores", marts.raw["app_stores"])
    return profile_columns(marts.warehouse.publish("stores", marts.stores)).select(
        "column_name",
        "column_position",
        "data_type",
        "row_count",
        (col("row_count") - col("null_count")).alias("filled_count"),
    )


def _inject_task_failure(df: DataFrame) -> DataFrame:
    """Add a sentinel row that makes one task fail after it has written all its other rows."""
    first_column = df.columns[0]
    sentinel = df.sparkSession.range(1).select(lit(True).alias("is_fault"))
    sorted_df = (
        union_by_name([df, sentinel]).hint("rebalance").sortWithinPartitions("is_fault")
    )
    fault_expr = when(col("is_fault"), raise_error(_INJECTED_FAULT_MESSAGE)).otherwise(
        col(first_column)
    )
    return sorted_df.withColumn(first_column, fault_expr).drop("is_fault")


def simulate_failed_write(marts: Marts) -> DataFrame:
    """Load the recognition mart as of the cutoff, force an overwrite to fail, then retry it."""
    warehouse, table = marts.warehouse, "recognitions"

    def summarize_table(stage: str) -> DataFrame:
        summary = warehouse.read(table).select(
            lit(stage).alias("stage"),
            count("*").alias("row_count"),
            count_distinct(*PHOTO_KEY).alias("photos"),
            count_distinct(*PHOTO_KEY, "shelf_row").alias("shelf_rows"),
            F.max("inference_id").alias("last_inference_id"),
        )
        return materialize(summary)

    recognitions = marts.raw.as_of(marts.settings.cutoff)["rec_recognitions"]
    detections = semi_join(marts.detections, recognitions, PHOTO_KEY)
    warehouse.overwrite(
        table, clean_recognitions(detections, recognitions, marts.settings)
    )
    before = summarize_table("before")
    try:
        warehouse.overwrite(table, _inject_task_failure(marts.recognitions))
    except (PySparkException, Py4JJavaError) as error:
        if _INJECTED_FAULT_MESSAGE not in str(error):
            raise
    else:
        raise RuntimeError("the overwrite hid its failure from the caller")
    after_failure = summarize_table("after_failure")
    warehouse.overwrite(table, marts.recognitions)
    return union_by_name([before, after_failure, summarize_table("after_retry")])
