"""Joins that stay eligible for skew handling by adaptive query execution (AQE).

Spark splits a skewed join only if both inputs come directly from a shuffle and nothing downstream
relies on the join's partitioning. Joining to an aggregate on the same key breaks the first
condition, and grouping by the key afterwards breaks the second. These helpers compare keys with
null-safe equality, for which Spark uses different partitioning expressions, so both conditions hold
regardless of the surrounding plan. No broadcast hints are used: Spark broadcasts a side only after
checking its size.
"""

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, shiftright

Keys = str | Sequence[str]
RowFilter = Callable[[DataFrame], DataFrame]

_ID_BLOCK_BITS = 10
_MAX_ID_BLOCKS = 100_000
# Every scanned row is tested against each range, so more ranges cost more than they save.
_MAX_ID_RANGES = 4


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns; unlike ``dropna``, this is pushed down."""
    return rows.filter(
        reduce(operator.and_, (col(name).isNotNull() for name in columns))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _join(
    rows: DataFrame, other: DataFrame, on: Keys, how: str, nulls_match: bool
) -> DataFrame:
    aliases = {key: f"_other_{key}" for key in ([on] if isinstance(on, str) else on)}
    if not nulls_match:
        other = filter_not_null(other, *aliases)
        if how in ("inner", "left_semi"):
            rows = filter_not_null(rows, *aliases)
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join the non-key columns of ``table`` to ``rows``; ``how`` is ``left`` or ``inner``."""
    return _join(rows, table, on, how, nulls_match)


def semi_join(
    rows: DataFrame, other: DataFrame, on: Keys, *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose join key exists in ``other``."""
    return _join(rows, other.select(on), on, "left_semi", nulls_match)


def anti_join(
    rows: DataFrame, other: DataFrame, on: Keys, *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose join key does not exist in ``other``."""
    return _join(rows, other.select(on), on, "left_anti", nulls_match)


def _collect_id_blocks(
    ids: DataFrame, column: str
) -> list[tuple[int | None, int | None]]:
    """Collect each block's min and max id, widening blocks until their count is within limit."""
    for bits in range(_ID_BLOCK_BITS, 64, _ID_BLOCK_BITS):
        blocks = ids.groupBy(shiftright(column, bits)).agg(F.min(column), F.max(column))
        bounds = blocks.take(_MAX_ID_BLOCKS + 1)
        if len(bounds) <= _MAX_ID_BLOCKS:
            break
    return [(min_id, max_id) for _, min_id, max_id in bounds]


def build_id_filter(ids: DataFrame, column: str) -> RowFilter:
    """Build a filter that restricts a large table to the materialized ``ids``, including null.

    Ids increase over time, so pushing a few range predicates down to the scan skips most files.
    Ranges are split at the widest gaps, so an old outlier id does not force a scan of all newer data.
    """
    blocks = _collect_id_blocks(ids, column)
    bounds = sorted(block for block in blocks if block[0] is not None)
    by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    splits = sorted({0, *by_gap[: _MAX_ID_RANGES - 1], len(bounds)})
    ranges = [
        col(column).between(bounds[a][0], bounds[b - 1][1]) for a, b in pairwise(splits)
    ]
    predicate = reduce(
        operator.or_, ranges, isnull(column) & lit(len(bounds) < len(blocks))
    )
    return lambda rows: semi_join(rows.filter(predicate), ids, column, nulls_match=True)
