"""Daily agent activity metrics and indicators of misreported visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from shelfline.functions.clock import minutes_between
from shelfline.functions.counts import sum_or_zero
from shelfline.functions.geo import distance_m, location
from shelfline.functions.text import is_blank
from shelfline.marts.sales_force import get_dated_visits, positive_duration
from shelfline.operators.intervals import overlapping_pairs
from shelfline.operators.joins import lookup, union_by_name, filter_not_null
from shelfline.operators.measures import previous
from shelfline.operators.scans import Scan, apply_per_group, scan_groups

AGENT_DAY_KEY = ["user_id", "visit_date"]


def _summarise_days(visits: DataFrame, scan: Scan) -> DataFrame:
    with_median = scan.lower_median(visits, AGENT_DAY_KEY, "minutes", "median_min")
    return with_median.groupBy(*AGENT_DAY_KEY).agg(
        count("*").alias("visits"),
        count_if(col("visit_completed")).alias("completed_visits"),
        count_distinct("store_id").alias("stores"),
        F.min("created_at_ts").alias("first_start"),
        F.max("completed_at_ts").alias("last_end"),
        sum_or_zero("minutes").alias("total_min"),
        F.max("median_min").alias("median_min"),
    )


def summarise_daily_activity(visits: DataFrame) -> DataFrame:
    with_duration = get_dated_visits(visits).withColumn("minutes", positive_duration())
    return apply_per_group(with_duration, AGENT_DAY_KEY, _summarise_days)


def compute_travel_legs(visits: DataFrame, stores: DataFrame) -> DataFrame:
    dated_visits = get_dated_visits(visits)
    store_location = location(col("latitude"), col("longitude"))
    stops = lookup(
        dated_visits,
        stores.select("store_id", store_location.alias("place")),
        "store_id",
    )
    lag_columns = {
        "previous_visit_id": previous("visit_id"),
        "left_at": previous("completed_at_ts"),
        "left_from": previous("place"),
    }
    legs = scan_groups(
        stops,
        AGENT_DAY_KEY,
        ["created_at_ts", "visit_id"],
        lag_columns,
        sized_by=dated_visits,
    )
    leg_metrics = filter_not_null(legs, "previous_visit_id").select(
        "visit_id",
        "user_id",
        "previous_visit_id",
        minutes_between(col("left_at"), col("created_at_ts")).alias("gap_min"),
        distance_m(col("left_from"), col("place")).alias("distance_m"),
    )
    kilometres = col("distance_m") / 1000
    hours = col("gap_min") / 60
    return leg_metrics.withColumn("speed_kmh", when(hours > 0, kilometres / hours))


def find_overlapping_visit_pairs(visits: DataFrame) -> DataFrame:
    pairs = overlapping_pairs(
        visits, ["user_id"], "visit_id", "created_at_ts", "completed_at_ts"
    )
    earlier, later = col("earlier"), col("later")
    overlap_end = least(earlier["completed_at_ts"], later["completed_at_ts"])
    return pairs.select(
        least(earlier["visit_id"], later["visit_id"]).alias("visit_a"),
        greatest(earlier["visit_id"], later["visit_id"]).alias("visit_b"),
        earlier["user_id"].alias("user_id"),
        minutes_between(later["created_at_ts"], overlap_end).alias("overlap_min"),
        coalesce(earlier["store_id"] == later["store_id"], lit(False)).alias(
            "same_store"
        ),
    )


def evidence(
    visits: DataFrame,
    routes: DataFrame,
    images: DataFrame,
    detection_counts: DataFrame,
    responses: DataFrame,
) -> DataFrame:
    """Return each visit's on-route flag and its image, detection and answer counts.

    ``detection_counts`` holds the number of ``detections`` per visit and photo.
    """
    answers_by_visit = responses.filter(~is_blank(col("ultima_respuesta"))).groupBy(
        "visit_id"
    )
    count_dfs = [
        images.select(
            "visit_id",
            lit(1).alias("images"),
            col("is_approved").cast("int").alias("approved_images"),
        ),
        detection_counts.select("visit_id", "detections"),
        answers_by_visit.agg(count_distinct("question_id").alias("answered_questions")),
    ]
    count_columns = ("images", "approved_images", "detections", "answered_questions")
    totals = (
        union_by_name(count_dfs)
        .groupBy("visit_id")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    route_assignments = routes.groupBy("user_id", "store_id").agg(
        count("*").alias("routes")
    )
    return (
        lookup(visits, route_assignments, ["user_id", "store_id"])
        .join(totals, "visit_id", "left")
        .select(
            "visit_id",
            "user_id",
            "store_id",
            "duration_min",
            col("routes").isNotNull().alias("on_route"),
            *(zeroifnull(name).alias(name) for name in count_columns),
        )
    )
