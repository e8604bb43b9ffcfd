"""Self-join on overlapping time intervals without a Cartesian product per group.

Each interval is assigned to the finest grid whose cells are at least as long as the interval, so
it spans at most two cells regardless of its duration. It is then joined only to the intervals that
start in those cells.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    collect_set,
    explode,
    explode_outer,
    log2,
    sequence,
    struct,
)

from shelfline.functions.clock import to_microseconds

# Cell length grows by a factor of 2**4 from one grid level to the next.
_BITS_PER_GRID = 4


def _cell(micros_col: str) -> Column:
    return call_function("shiftright", col(micros_col), col("_grid"))


def overlapping_pairs(
    df: DataFrame, keys: Sequence[str], id_col: str, start: str, end: str
) -> DataFrame:
    """Return each pair of overlapping rows with equal keys as ``earlier`` and ``later`` structs.

    Intervals that only share an endpoint do not overlap. Those without a positive length are
    ignored.
    """
    length_bits = log2(col("_to") - col("_from"))
    intervals = df.filter(col(end) > col(start)).select(
        *keys,
        struct(*df.columns).alias("_row"),
        to_microseconds(col(start)).alias("_from"),
        to_microseconds(col(end)).alias("_to"),
    )
    intervals = intervals.withColumn(
        "_grid", (ceil(length_bits / _BITS_PER_GRID) * _BITS_PER_GRID).cast("int")
    )
    covered_cells = intervals.select(
        *keys,
        "_grid",
        explode(sequence(_cell("_from"), _cell("_to"))).alias("_cell"),
        col("_row").alias("earlier"),
    )
    grids_in_use = intervals.select(collect_set("_grid")).scalar()
    start_cells = (
        intervals.withColumn("_grids", grids_in_use)
        .withColumn("_grid", explode_outer("_grids"))
        .select(
            *keys, "_grid", _cell("_from").alias("_cell"), col("_row").alias("later")
        )
    )
    earlier, later = col("earlier"), col("later")
    is_ordered = (earlier[start] < later[start]) | (
        (earlier[start] == later[start]) & (earlier[id_col] < later[id_col])
    )
    candidates = covered_cells.join(start_cells, [*keys, "_grid", "_cell"])
    return candidates.filter(is_ordered & (later[start] < earlier[end])).select(
        "earlier", "later"
    )
