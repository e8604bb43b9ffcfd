"""Jobs that keep the stored marts up to date.

Each incremental job checkpoints the raw files it has merged alongside its table and processes only
new files on the next run. Its first run loads the table as of ``Settings.cutoff`` and merges in
the rest.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfline.marts.graph import Source, open_marts
from shelfline.plans import drills
from shelfline.plans.merges import (
    IncrementalImages,
    IncrementalResponses,
    IncrementalVisits,
)
from shelfline.plans.refresh import describe_stored_marts, refresh


def refresh_all_marts(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild and overwrite all nine marts, then summarize the stored tables.

    Returns one row per table, with its row count and column names as read back from the catalog.
    """
    marts = open_marts(spark, source)
    refresh(spark, marts.settings, marts.raw)
    return describe_stored_marts(marts.warehouse)


def refresh_restart_after_stop(spark: SparkSession, source: Source) -> DataFrame:
    """Simulate a refresh interrupted after four writes, restart it, and count rows at each stage.

    Runs in a sandbox namespace seeded with the marts as of the cutoff. At the interruption, four
    tables are refreshed and five are stale but intact; the restart writes only those five.
    """
    return drills.simulate_restart(open_marts(spark, source).in_sandbox(), "routes")


def mart_schema_replacement(spark: SparkSession, source: Source) -> DataFrame:
    """Simulate overwriting a table with a different schema, and profile the resulting columns.

    Runs in a sandbox namespace, where the store mart replaces a copy of the raw stores.
    Returns one row per resulting column, with its position, type and non-null count.
    """
    return drills.simulate_schema_change(open_marts(spark, source).in_sandbox())


def mart_atomic_overwrite(spark: SparkSession, source: Source) -> DataFrame:
    """Simulate an overwrite failing mid-write, retry it, and summarize the table at each stage.

    Runs on the recognition mart in a sandbox namespace. The ``before`` and ``after_failure`` rows
    must match, and ``after_retry`` describes the complete new mart.
    """
    return drills.simulate_failed_write(open_marts(spark, source).in_sandbox())


def responses_incremental_merge(spark: SparkSession, source: Source) -> DataFrame:
    """Merge newly arrived visits and answers into the stored final answers, and log each change.

    Afterwards ``responses_merged`` equals the response mart. Returns one row per inserted, updated
    or deleted answer, with its old and new value and source. A row is deleted when a late-arriving
    automatic answer supersedes its ``resp_id``.
    """
    return IncrementalResponses(open_marts(spark, source, from_scratch=True)).catch_up()


def images_incremental_merge(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert late-arriving images, visits and recognitions by URL, and log each change.

    Afterwards ``images_merged`` equals the image mart. Returns one row per new or changed URL. A
    row changes when a late recognition adds an outcome or a late visit makes a lower image id
    eligible.
    """
    return IncrementalImages(open_marts(spark, source, from_scratch=True)).catch_up()


def visits_late_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Write new and late visits to their local-date partitions, leaving the others untouched.

    Afterwards ``visits_by_day`` holds each clean visit once. Returns one row per day, with its row
    count before and after and a status of ``new``, ``backfilled`` or ``untouched``.
    """
    return IncrementalVisits(open_marts(spark, source, from_scratch=True)).catch_up()
