"""Store visit coverage and recency metrics.

Visits are first reduced to one row per store and day or week. The number of dates then bounds
every window partition, even when visits are heavily skewed towards one store.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    grouping_id,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    stack,
    try_divide,
    when,
    zeroifnull,
)

from shelfline.functions.clock import week_start
from shelfline.functions.counts import sum_or_zero
from shelfline.marts.sales_force import get_dated_visits, positive_duration
from shelfline.operators.grids import cross_join_values
from shelfline.operators.joins import lookup, union_by_name, filter_not_null
from shelfline.operators.picks import last_per_key

HIERARCHY = ["commercial_management", "sales_management", "cedi"]


def compute_route_coverage(visits: DataFrame, routes: DataFrame) -> DataFrame:
    join_keys = ["user_id", "store_id"]
    dated_visits = filter_not_null(visits, "created_at_ts", "store_id")
    visit_weeks = dated_visits.select(
        *join_keys, week_start(col("created_at_ts")).alias("week_start")
    )
    planned = (
        filter_not_null(routes, "store_id")
        .select(*join_keys, lit(True).alias("planned"))
        .distinct()
    )
    visited_counts = (
        visit_weeks.distinct()
        .join(planned, join_keys, "left")
        .groupBy("user_id", "week_start")
        .agg(
            count("planned").alias("visited_stores"),
            count_if(col("planned").isNull()).alias("off_route_stores"),
        )
    )
    agents = (
        union_by_name([planned, visit_weeks])
        .groupBy("user_id")
        .agg(count("planned").alias("planned_stores"))
    )
    agent_weeks = cross_join_values(agents, visit_weeks, "week_start")
    weekly_counts = agent_weeks.join(
        visited_counts, ["user_id", "week_start"], "left"
    ).fillna(0)
    return weekly_counts.withColumn(
        "coverage", try_divide("visited_stores", "planned_stores")
    )


def compute_visit_recency(visits: DataFrame, stores: DataFrame) -> DataFrame:
    dated_visits = get_dated_visits(visits)
    order_by = ["created_at_ts", "visit_id"]
    store_day_key = ["store_id", "visit_date"]
    store_days = last_per_key(
        dated_visits.select(*store_day_key, *order_by, "user_id"),
        store_day_key,
        order_by,
    )
    previous_visit_date = lag("visit_date").over(
        Window.partitionBy("store_id").orderBy("visit_date")
    )
    visit_stats = (
        store_days.withColumn("pause", datediff("visit_date", previous_visit_date))
        .groupBy("store_id")
        .agg(
            count("*").alias("visit_days"),
            F.max("visit_date").alias("last_visit_date"),
            max_by("user_id", "visit_date").alias("last_user_id"),
            F.max("pause").alias("longest_gap_days"),
        )
    )
    max_visit_date = dated_visits.select(F.max("visit_date")).scalar()
    return stores.join(visit_stats, "store_id", "left").select(
        "store_id",
        zeroifnull("visit_days").alias("visit_days"),
        "last_visit_date",
        "last_user_id",
        datediff(max_visit_date, "last_visit_date").alias("days_since"),
        "longest_gap_days",
    )


def compute_territory_totals(visits: DataFrame, stores: DataFrame) -> DataFrame:
    territories = stores.select("store_id", *HIERARCHY)
    visit_stats = visits.groupBy("store_id", "user_id").agg(
        count("*").alias("visits"),
        F.sum(positive_duration()).alias("minutes"),
        count(positive_duration()).alias("timed_visits"),
    )
    # Rows with a null user_id represent stores. An all-null row guarantees a grand total.
    null_row = stores.sparkSession.range(1).select()
    rollup_input = union_by_name(
        [territories, lookup(visit_stats, territories, "store_id", "inner"), null_row]
    )
    is_visit_row = col("user_id").isNotNull()
    totals = rollup_input.rollup(*HIERARCHY).agg(
        (len(HIERARCHY) - bit_count(grouping_id())).alias("depth"),
        count(when(~is_visit_row, col("store_id"))).alias("stores"),
        count_distinct(when(is_visit_row, col("store_id"))).alias("visited_stores"),
        sum_or_zero("visits").alias("visits"),
        count_distinct("user_id").alias("agents"),
        try_divide(F.sum("minutes"), F.sum("timed_visits")).alias("mean_duration_min"),
    )
    totals = totals.filter((col("stores") > 0) | (col("depth") == 0))
    return totals.select("depth", *(name for name in totals.columns if name != "depth"))


def compute_rolling_coverage(
    visits: DataFrame, stores: DataFrame, window_days: int = 28
) -> DataFrame:
    """Compute exact distinct store counts over a sliding window without exploding visits by day.

    A visit covers its store until the next visit or for ``window_days``, whichever ends first.
    These intervals never overlap, so a running sum of +1 at each start and -1 at each end counts
    each store once.
    """
    dated_visits = get_dated_visits(visits)
    store_centres = stores.select("store_id", "cedi")
    store_days = (
        dated_visits.select("store_id", "visit_date")
        .distinct()
        .join(store_centres, "store_id")
    )
    next_visit_date = lead("visit_date").over(
        Window.partitionBy("store_id").orderBy("visit_date")
    )
    intervals = store_days.withColumn(
        "lapses", least(next_visit_date, date_add("visit_date", window_days))
    )
    boundary_events = stack(lit(2), "visit_date", lit(1), "lapses", lit(-1))
    daily_deltas = (
        intervals.select("cedi", boundary_events.alias("report_date", "step"))
        .groupBy("cedi", "report_date")
        .agg(F.sum("step").alias("step"))
    )

    date_range = dated_visits.select(
        sequence(F.min("visit_date"), F.max("visit_date")).alias("days")
    )
    calendar = date_range.select(explode("days").alias("report_date"))
    store_counts = store_centres.groupBy("cedi").agg(count("*").alias("stores"))
    centre_days = cross_join_values(store_counts, calendar, "report_date")
    covered_stores = zeroifnull(
        F.sum("step").over(Window.partitionBy("cedi").orderBy("report_date"))
    )
    daily_counts = lookup(
        centre_days, daily_deltas, ["cedi", "report_date"], nulls_match=True
    ).select("cedi", "report_date", "stores", covered_stores.alias("covered_stores"))
    return daily_counts.withColumn("coverage", col("covered_stores") / col("stores"))
