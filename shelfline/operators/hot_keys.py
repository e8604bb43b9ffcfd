"""Hot key detection, partition sizing and joins for skewed data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from shelfline.operators.joins import anti_join, semi_join, lookup
from shelfline.sources.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.shelfline.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000
ROWS_PER_TASK = 250_000
MAX_COMMON_KEYS = 100_000

# Expected sample size for a group at the limit, which gives an estimation error of about 5%.
_SAMPLED_ROWS_AT_LIMIT = 400
_MAX_TASK_GROWTH = 200


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def compute_partition_count(
    spark: SparkSession, row_count: int, rows_per_task: float
) -> int:
    """Return the number of partitions to use for ``row_count`` rows.

    The count is capped at ``spark.sql.shuffle.partitions``, unless that would make partitions
    larger than a fixed multiple of ``rows_per_task``.
    """
    target = row_count / rows_per_task
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return math.ceil(max(min(target, shuffle_partitions), target / _MAX_TASK_GROWTH, 1))


def _estimate_group_sizes(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / limit)
    sampled = df.select(*keys).sample(fraction, seed=0)
    return sampled.groupBy(*keys).agg((F.count("*") / fraction).alias("count"))


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], limit: int | None = None
) -> DataFrame:
    limit = limit or get_max_group_rows(df.sparkSession)
    return _estimate_group_sizes(df, keys, limit).filter(col("count") > limit)


def estimate_rows(df: DataFrame, keys: Sequence[str]) -> tuple[float, float]:
    """Estimate the total row count and the row count of the largest group."""
    sizes = _estimate_group_sizes(df, keys, get_max_group_rows(df.sparkSession))
    total, largest = sizes.select(F.sum("count"), F.max("count")).first()
    return total or 0, largest or 0


def repartition_by_key(df: DataFrame, keys: Sequence[str], size: float) -> DataFrame:
    """Repartition about ``size`` rows by key, into partitions that do not grow with the table.

    Spark sizes partitions by compressed bytes and never exceeds the session's shuffle partition
    count, but each subsequent sort or aggregation in the same task buffers all of its rows again.
    """
    if size <= ROWS_PER_TASK:
        return df.repartition(*keys)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores * math.ceil(size / ROWS_PER_TASK / cores), *keys)


def split_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    *,
    sized_by: DataFrame | None = None,
    limit: int | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular and hot groups; the latter is None if there are no hot keys.

    Group sizes are estimated eagerly. Pass ``sized_by`` if its key columns are cheaper to read than
    those of ``df``. The estimate only affects routing: every row is in exactly one output.
    """
    hot_keys = _find_hot_keys(df if sized_by is None else sized_by, keys, limit)
    if hot_keys.isEmpty():
        return df, None
    hot_keys = materialize(hot_keys)
    return (
        anti_join(df, hot_keys, keys, nulls_match=True),
        semi_join(df, hot_keys, keys, nulls_match=True),
    )


def join_copartitioned(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join to ``table``, reusing the existing partitioning of ``df`` by ``keys``.

    Spark cannot split skewed partitions in such a join, so ``df`` is reshuffled if ``table`` has
    a hot key.
    """
    table = materialize(table)
    if _find_hot_keys(table, keys).isEmpty():
        return df.join(table, list(keys))
    return lookup(df, table, keys, "inner")


def join_skewed(
    df: DataFrame, table: DataFrame, keys: Sequence[str], count: str
) -> DataFrame:
    """Perform a null-safe inner join on skewed keys, keeping partition sizes bounded.

    ``table`` must be materialized and hold each key's row count in the ``count`` column. A bounded
    number of the most common keys are broadcast to avoid shuffling their rows. The remaining keys
    are too rare to cause skew and are joined after ``repartition_by_key``.
    """

    def sum_counts(counts_df: DataFrame) -> int:
        return counts_df.select(F.sum(count)).first()[0] or 0

    is_common = col(count) > sum_counts(table) / MAX_COMMON_KEYS
    common = broadcast(table.filter(is_common))
    rare = table.filter(~is_common)
    size = sum_counts(rare)
    # Struct equality already matches null fields; a null-safe comparison would reshuffle both sides.
    left, right = (
        repartition_by_key(
            side.withColumn("_key", struct(*keys)).drop(*keys), ["_key"], size
        )
        for side in (anti_join(df, common, keys, nulls_match=True), rare)
    )
    rare_joined = left.join(right, "_key").select("*", "_key.*").drop("_key")
    return lookup(df, common, keys, "inner", nulls_match=True).unionByName(rare_joined)
