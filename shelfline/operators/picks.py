"""Deduplication and top-N selection per key, with map-side reduction before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct

# Up to this many rows per key, Spark also applies the rank filter before the shuffle.
MAX_TOP_ROWS = 1000


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order)).alias("_row")
    )
    return selected.select(*keys, "_row.*").select(*df.columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``. Nulls sort first, and null keys form a group."""
    return _select_row_per_key(df, keys, order, min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``. Nulls sort first, so non-nulls take precedence."""
    return _select_row_per_key(df, keys, order, max_by)


def lowest_id_per_key(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return the row with the lowest id per key.

    Ids must be non-null and may repeat only in exact duplicates. Each column is aggregated
    separately, so Spark can prune unused columns and avoid a sort if the rest are numeric.
    """
    aggregates = (
        min_by(name, id_col).alias(name) for name in df.columns if name not in keys
    )
    return df.groupBy(*keys).agg(*aggregates).select(*df.columns)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``."""
    if n > MAX_TOP_ROWS:
        raise ValueError(
            f"use scan_groups to rank more than {MAX_TOP_ROWS} rows per key"
        )
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= n)
