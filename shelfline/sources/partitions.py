"""Atomic per-partition replacement using Spark's dynamic partition overwrite.

Spark writes new files to a staging directory while the existing files remain readable, and discards
the staged files if the job fails. Partition directories are swapped only after all tasks succeed.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from shelfline.session import spark_settings
from shelfline.sources.files import exists, hadoop_path, list_names

# Spark's naming conventions for staging directories, success markers and null partitions.
_STAGING_PREFIX = ".spark-staging-"
_SUCCESS_MARKER = "_SUCCESS"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_folder(root: str, column: str, value: object) -> str:
    """Return a partition's path. The value must not need escaping (numbers, dates, table names)."""
    return f"{root}/{column}={_NULL_PARTITION if value is None else value}"


def recover_partition_swaps(spark: SparkSession, root: str) -> None:
    """Move fully staged partitions into place if a writer crashed after deleting the old ones."""
    file_system, _ = hadoop_path(spark, root)

    def to_path(location: str):
        return hadoop_path(spark, location)[1]

    staging_dirs = [
        f"{root}/{name}" for name in list_names(spark, root, f"{_STAGING_PREFIX}*")
    ]
    staging_dirs.sort(
        key=lambda directory: file_system.getFileStatus(
            to_path(directory)
        ).getModificationTime()
    )
    for staging_dir in reversed(staging_dirs):
        if exists(spark, f"{staging_dir}/{_SUCCESS_MARKER}"):
            for name in list_names(spark, staging_dir, "*=*"):
                if not exists(spark, f"{root}/{name}"):
                    file_system.rename(
                        to_path(f"{staging_dir}/{name}"), to_path(f"{root}/{name}")
                    )


def overwrite_and_find_unwritten(
    spark: SparkSession,
    root: str,
    column: str,
    values: Iterable,
    overwrite: Callable[[], None],
) -> list:
    """Run a dynamic overwrite and return the partition values that received no rows."""

    def list_files(value: object) -> list[str]:
        return list_names(spark, partition_folder(root, column, value))

    files_before = {value: list_files(value) for value in values}
    overwrite()
    return [value for value in files_before if list_files(value) == files_before[value]]


def overwrite_partitions(
    df: DataFrame,
    root: str,
    column: str,
    values: list[str],
    file_format: str,
    **options: str,
) -> None:
    """Overwrite a small set of partitions with ``df``, truncating any that receive no rows."""
    spark = df.sparkSession

    def overwrite() -> None:
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        # One concurrent writer per partition avoids a sort on the partition column.
        with spark_settings(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": len(values) + 1}
        ):
            writer.save(root, file_format, "overwrite", column, **options)

    recover_partition_swaps(spark, root)
    for value in overwrite_and_find_unwritten(spark, root, column, values, overwrite):
        partition_dir = partition_folder(root, column, value)
        df.drop(column).limit(0).write.save(
            partition_dir, file_format, "overwrite", **options
        )
