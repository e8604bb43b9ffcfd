"""Skew-tolerant window calculations that support groups too large for one task.

A Spark window processes each group in a single task, which stalls the job when one photo, store or
agent accounts for a large share of the rows. Transforms are therefore written once, as a function
of ``(df, scan)``, and passed to ``apply_per_group``. Regular groups use a ``Scan``: plain windows
that share a single shuffle. Hot groups, if any, use a ``SlicedScan``, which produces the same
result by pre-aggregating and by range partitioning the sorted rows into slices.

Ordering is ascending with nulls first, and the last order column must be unique within the group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from shelfline.operators.hot_keys import (
    estimate_rows,
    repartition_by_key,
    get_max_group_rows,
    split_hot_groups,
    compute_partition_count,
)
from shelfline.operators.joins import semi_join, lookup, filter_not_null
from shelfline.operators.measures import (
    UNBOUNDED_FRAME,
    PRECEDING_FRAME,
    Measure,
    group_sum,
    previous,
    running_count,
    running_sum,
)
from shelfline.sources.scratch import materialize

Names = Sequence[str]
Step = Mapping[str, Measure]

_SLICE = "_slice"
_SEQUENCE = "_sequence"
_SLICES_PER_HOT_GROUP = 4


def _build_cluster_steps(value: str, max_gap: Column) -> tuple[Step, Step]:
    is_cluster_start = col("_before").isNull() | (col(value) - col("_before") > max_gap)
    return {"_before": previous(value)}, {"_opened": running_count(is_cluster_start)}


class Scan:
    """Adds window columns, processing each group in a single task."""

    def __call__(
        self, df: DataFrame, keys: Names, order: Names, *steps: Step
    ) -> DataFrame:
        """Add each step's measures as columns; a step may reference columns from earlier steps."""
        window = Window.partitionBy(*keys).orderBy(*order)
        for step in steps:
            df = df.withColumns({name: step[name].within(window) for name in step})
        return df

    def attach(
        self, df: DataFrame, table: DataFrame, keys: Names, how: str
    ) -> DataFrame:
        """Perform a ``left`` or ``inner`` join on the keys ``df`` is already partitioned by."""
        return df.join(table, list(keys), how)

    def totals(self, df: DataFrame, keys: Names, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to every row."""
        window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )

    def number(self, df: DataFrame, keys: Names, order: Names, name: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(name, row_number().over(window).cast("long"))

    def lower_median(
        self, df: DataFrame, keys: Names, value: str, name: str
    ) -> DataFrame:
        """Add the exact lower median of a double column (2 for 1, 2, 3, 4), ignoring nulls."""
        median = expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{value}`)")
        return self.totals(df, keys, **{name: median})

    def cluster(
        self, df: DataFrame, keys: Names, order: Names, max_gap: Column, name: str
    ) -> DataFrame:
        """Add a 0-based cluster number based on gaps in the first order column.

        A row starts a new cluster if it exceeds the previous value by strictly more than
        ``max_gap``, so consecutive small gaps stay in one cluster. Each null forms its own cluster.
        ``max_gap`` must be non-negative and constant within a group.
        """
        counted = self(df, keys, order, *_build_cluster_steps(order[0], max_gap))
        return counted.withColumn(name, col("_opened") - 1).drop("_before", "_opened")


class SlicedScan(Scan):
    """A ``Scan`` for groups of any size, range partitioned evenly into ``tasks`` slices.

    Lookup tables are materialized before joining, so that Spark knows their size and broadcasts
    them only if they are small.
    """

    def __init__(self, tasks: int):
        self.tasks = tasks

    def __call__(
        self, df: DataFrame, keys: Names, order: Names, *steps: Step
    ) -> DataFrame:
        """Evaluate the window per slice, then combine it with the carry from the other slices."""
        df = self._sliced(df, keys, order).repartitionById(self.tasks, _SLICE)
        window = Window.partitionBy(*keys, _SLICE).orderBy(_SEQUENCE)
        for step in steps:
            columns = {
                name: measure.combine(
                    measure.within(window), col(f"_carry_{name}"), window
                )
                for name, measure in step.items()
            }
            df = _with_summary(df, self._carries(df, keys, step), [*keys, _SLICE])
            df = df.withColumns(columns).drop(*(f"_carry_{name}" for name in step))
        return df.drop(_SLICE, _SEQUENCE)

    def attach(
        self, df: DataFrame, table: DataFrame, keys: Names, how: str
    ) -> DataFrame:
        """Filter ``table`` to the few hot keys so it can be joined without shuffling ``df``."""
        matched = semi_join(table, df.select(*keys).distinct(), keys)
        return lookup(df, materialize(matched), keys, how)

    def totals(self, df: DataFrame, keys: Names, **aggregates: Column) -> DataFrame:
        agg_exprs = (agg.alias(name) for name, agg in aggregates.items())
        return _with_summary(df, df.groupBy(*keys).agg(*agg_exprs), keys)

    def number(self, df: DataFrame, keys: Names, order: Names, name: str) -> DataFrame:
        """Compute row numbers by adding an offset to each slice's existing sequence numbers."""
        df = self._sliced(df, keys, order)
        slice_stats = df.groupBy(*keys, _SLICE).agg(
            count("*").alias("_rows"), F.min(_SEQUENCE).alias("_first")
        )
        preceding_slices = (
            Window.partitionBy(*keys).orderBy(_SLICE).rowsBetween(*PRECEDING_FRAME)
        )
        offset = zeroifnull(F.sum("_rows").over(preceding_slices)) - col("_first") + 1
        offsets = slice_stats.select(*keys, _SLICE, offset.alias(name))
        joined = _with_summary(df, offsets, [*keys, _SLICE])
        return joined.withColumn(name, col(name) + col(_SEQUENCE)).drop(
            _SLICE, _SEQUENCE
        )

    def lower_median(
        self, df: DataFrame, keys: Names, value: str, name: str
    ) -> DataFrame:
        histogram = materialize(
            filter_not_null(df, value).groupBy(*keys, value).count()
        )
        return _with_summary(df, histogram_medians(histogram, keys, value, name), keys)

    def cluster(
        self, df: DataFrame, keys: Names, order: Names, max_gap: Column, name: str
    ) -> DataFrame:
        """Cluster only the distinct values and join back, since equal values share a cluster."""
        value = col(order[0])
        # Nulls and infinities are not within max_gap of themselves, so they must stay distinct.
        tiebreaker = when(value - value <= max_gap, None).otherwise(struct(*order))
        df = df.withColumn("_own_place", tiebreaker)
        point_cols = [order[0], "_own_place"]
        points = materialize(
            df.select(*keys, *point_cols, max_gap.alias("_max_gap")).distinct()
        )
        counted = scan_groups(
            points, keys, point_cols, *_build_cluster_steps(order[0], col("_max_gap"))
        )
        clusters = counted.select(*keys, *point_cols, (col("_opened") - 1).alias(name))
        return _with_summary(df, clusters, [*keys, *point_cols]).drop("_own_place")

    def _sliced(self, df: DataFrame, keys: Names, order: Names) -> DataFrame:
        """Sort rows into slices, materializing them since range boundaries are nondeterministic."""
        sorted_df = df.repartitionByRange(
            self.tasks, *keys, *order
        ).sortWithinPartitions(*keys, *order)
        position_cols = {
            _SLICE: spark_partition_id(),
            _SEQUENCE: monotonically_increasing_id(),
        }
        return materialize(sorted_df.withColumns(position_cols))

    @staticmethod
    def _carries(df: DataFrame, keys: Names, step: Step) -> DataFrame:
        """Compute carries for groups that cross a slice boundary: at most two rows per slice."""
        summaries = df.groupBy(*keys, _SLICE).agg(
            *(
                measure.summary(col(_SEQUENCE)).alias(name)
                for name, measure in step.items()
            )
        )
        window = Window.partitionBy(*keys).orderBy(_SLICE)
        carries = summaries.select(
            *keys,
            _SLICE,
            (count("*").over(window.rowsBetween(*UNBOUNDED_FRAME)) > 1).alias("_spans"),
            *(
                step[name].carry(col(name), window).alias(f"_carry_{name}")
                for name in step
            ),
        )
        return carries.filter("_spans").drop("_spans")


def _with_summary(df: DataFrame, summary: DataFrame, keys: Names) -> DataFrame:
    return lookup(df, materialize(summary), keys, nulls_match=True)


GroupTransform = Callable[[DataFrame, Scan], DataFrame]


def apply_per_group(
    df: DataFrame,
    keys: Names,
    transform: GroupTransform,
    *,
    sized_by: DataFrame | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda subset: subset,
    order: Names = (),
) -> DataFrame:
    """Apply ``transform`` to every group; its scans and aggregates must group by at least ``keys``.

    Args:
        sized_by: A cheaper-to-read DataFrame with the same keys, used to estimate group sizes.
        prepare: An expensive row-wise transform that runs once per row, before the shuffle.
        order: The ordering of the transform's first scan, so that earlier totals share its sort.
    """
    total_rows, largest_group_rows = estimate_rows(
        df if sized_by is None else sized_by, keys
    )
    regular_df, hot_df = df, None
    if largest_group_rows > get_max_group_rows(df.sparkSession):
        regular_df, hot_df = split_hot_groups(df, keys, sized_by=sized_by)
    shuffled = repartition_by_key(prepare(regular_df), keys, total_rows)
    result = transform(
        shuffled.sortWithinPartitions(*keys, *order) if order else shuffled, Scan()
    )
    if hot_df is None:
        return result
    spark = df.sparkSession
    hot_df = materialize(prepare(hot_df))
    tasks = compute_partition_count(
        spark, hot_df.count(), get_max_group_rows(spark) / _SLICES_PER_HOT_GROUP
    )
    return result.unionByName(transform(hot_df, SlicedScan(tasks)))


def scan_groups(
    df: DataFrame,
    keys: Names,
    order: Names,
    *steps: Step,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Run a single ordered scan over every group using ``apply_per_group``."""
    return apply_per_group(
        df,
        keys,
        lambda subset, scan: scan(subset, keys, order, *steps),
        sized_by=sized_by,
    )


def with_cumulative_counts(histogram: DataFrame, keys: Names, value: str) -> DataFrame:
    """Given the ``count`` of each distinct value, add ``count_so_far`` and ``count_in_group``."""
    counts = {
        "count_so_far": running_sum("count"),
        "count_in_group": group_sum("count"),
    }
    return scan_groups(histogram, keys, [value], counts)


def histogram_medians(
    histogram: DataFrame, keys: Names, value: str, name: str
) -> DataFrame:
    """Return each group's exact lower median, given the ``count`` of each distinct value."""
    cumulative = with_cumulative_counts(histogram, keys, value)
    upper_half = cumulative.filter(2 * col("count_so_far") >= col("count_in_group"))
    return upper_half.groupBy(*keys).agg(F.min(value).alias(name))
