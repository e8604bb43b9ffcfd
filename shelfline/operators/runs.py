"""Run-length encoding (gaps and islands) within ordered groups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from shelfline.operators.measures import (
    following,
    position,
    previous,
    running_count,
    running_max,
)
from shelfline.operators.scans import Names, Scan


def run_length_encode(
    df: DataFrame, scan: Scan, keys: Names, order: Names, value: str
) -> DataFrame:
    """Return one row per run of consecutive equal values; each null forms its own run.

    The output has the keys, the value, ``run_number``, ``run_length``, and the first order column's
    value at the start of this run (``run_start``) and of the next run (``next_start``).
    """
    is_run_start = ~coalesce(col(value) == col("_before"), lit(False))
    is_run_end = ~coalesce(col(value) == col("_after"), lit(False))
    neighbour_measures = {
        "_before": previous(value),
        "_after": following(value),
        "_position": position(),
        "next_start": following(order[0]),
    }
    run_measures = {
        "run_number": running_count(is_run_start),
        "run_start": running_max(when(is_run_start, col(order[0]))),
        "_opened_at": running_max(when(is_run_start, col("_position"))),
    }
    length = col("_position") - col("_opened_at") + 1
    return (
        scan(df, keys, order, neighbour_measures, run_measures)
        .filter(is_run_end)
        .select(
            *keys,
            value,
            "run_number",
            length.alias("run_length"),
            "run_start",
            "next_start"
        )
    )
