"""Stock-outs and shelf changes between a store's consecutive photographed visits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    least,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    product,
    size,
    struct,
    zeroifnull,
)

from shelfline.marts.catalog import OBJECT_ID
from shelfline.operators.joins import filter_not_null
from shelfline.operators.measures import following, position, previous
from shelfline.operators.scans import GroupTransform, Scan, apply_per_group, scan_groups
from shelfline.sources.scratch import materialize

STORE_KEY = ["store_id"]
VISIT_ORDER = ["created_at_ts", "visit_id"]


def build_visit_shelves(sightings: DataFrame) -> DataFrame:
    """Return one row per photographed visit, with a ``shelf`` map from object id to facings.

    Facings are pre-aggregated, so the map size is bounded by the detector's label count.
    """
    visit_columns = [*STORE_KEY, *VISIT_ORDER, "visit_date"]
    valid_sightings = filter_not_null(sightings, *STORE_KEY, "visit_date", OBJECT_ID)
    facing_counts = valid_sightings.groupBy(*visit_columns, OBJECT_ID).agg(
        F.sum("facings").alias("facings")
    )
    shelf = map_from_entries(collect_list(struct(OBJECT_ID, "facings")))
    return facing_counts.groupBy(*visit_columns).agg(shelf.alias("shelf"))


def _find_stock_outs(
    shelves: DataFrame, scan: Scan, *passthrough_columns: str
) -> DataFrame:
    """Detect each stock-out from the preceding sighting, without generating rows for absences."""
    visit_measures = {
        "turn": position(),
        "next_visit_id": following("visit_id"),
        "next_date": following("visit_date"),
    }
    visit_objects = scan(shelves, STORE_KEY, VISIT_ORDER, visit_measures).select(
        *STORE_KEY,
        "visit_date",
        *visit_measures,
        *passthrough_columns,
        explode("shelf").alias(OBJECT_ID, "last_facings"),
    )
    sighting_measures = {
        "shown_before": previous("turn"),
        "shown_next": following("turn"),
        "back_date": following("visit_date"),
    }
    visit_number = col("turn")
    in_previous_visit = col("shown_before") == visit_number - 1
    missing_in_next_visit = col("next_visit_id").isNotNull() & ~col(
        "shown_next"
    ).eqNullSafe(visit_number + 1)
    return (
        scan(visit_objects, [*STORE_KEY, OBJECT_ID], ["turn"], sighting_measures)
        .filter(in_previous_visit & missing_in_next_visit)
        .select(
            col("next_visit_id").alias("visit_id"),
            OBJECT_ID,
            *STORE_KEY,
            col("next_date").alias("visit_date"),
            "last_facings",
            "back_date",
            *passthrough_columns,
        )
    )


def _apply_per_store(sightings: DataFrame, transform: GroupTransform) -> DataFrame:
    """Apply ``transform`` to each store's shelves.

    The transform explodes each shelf map, so groups are sized by their exploded row count.
    """
    shelves = materialize(build_visit_shelves(sightings))
    return apply_per_group(
        shelves,
        STORE_KEY,
        transform,
        sized_by=shelves.select(*STORE_KEY, explode("shelf")),
    )


def find_stock_outs(sightings: DataFrame) -> DataFrame:
    return _apply_per_store(sightings, _find_stock_outs)


def _find_stock_outs_with_censoring(shelves: DataFrame, scan: Scan) -> DataFrame:
    with_censoring_date = scan.totals(
        shelves, STORE_KEY, watched_until=F.max("visit_date")
    )
    return _find_stock_outs(with_censoring_date, scan, "watched_until")


def estimate_recovery_curves(sightings: DataFrame) -> DataFrame:
    """Estimate a Kaplan-Meier survival curve of stock-out duration for each object.

    Ongoing stock-outs are right-censored at the store's last photographed visit. Dropping them
    would underestimate recovery time. Each window partition has only one row per distinct duration.
    """
    stock_outs = _apply_per_store(sightings, _find_stock_outs_with_censoring)
    duration_days = datediff(coalesce("back_date", "watched_until"), "visit_date")
    event_counts = stock_outs.groupBy(OBJECT_ID, duration_days.alias("days")).agg(
        count("*").alias("ended"), count("back_date").alias("restocked")
    )
    object_window = Window.partitionBy(OBJECT_ID)
    at_risk_count = F.sum("ended").over(object_window.orderBy(desc("days")))
    risk_table = event_counts.select(
        OBJECT_ID, "days", at_risk_count.alias("open_spells"), "restocked"
    )
    survival = product(1 - col("restocked") / col("open_spells"))
    return risk_table.withColumn(
        "still_out_share", survival.over(object_window.orderBy("days"))
    )


def _total(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, value: acc + value)


def detect_shelf_changes(sightings: DataFrame, visits: DataFrame) -> DataFrame:
    """Compare each visit's shelf with that of the store's previous photographed visit.

    ``visits`` is only used to detect skewed stores with too many visits for a single task.
    """
    lag_columns = {
        "previous_visit_id": previous("visit_id"),
        "previous_shelf": previous("shelf"),
    }
    visit_pairs = scan_groups(
        build_visit_shelves(sightings),
        STORE_KEY,
        VISIT_ORDER,
        lag_columns,
        sized_by=visits,
    )
    min_facings = map_zip_with(
        "shelf",
        "previous_shelf",
        lambda _, curr, prev: least(zeroifnull(curr), zeroifnull(prev)),
    )
    comparisons = filter_not_null(visit_pairs, "previous_visit_id").withColumn(
        "common", array_remove(map_values(min_facings), 0)
    )
    shared_object_count = size("common").cast("long")
    shared_facings = _total(col("common"))
    total_facings = _total(map_values("shelf")) + _total(map_values("previous_shelf"))
    return comparisons.select(
        "visit_id",
        *STORE_KEY,
        "previous_visit_id",
        (size("shelf") - shared_object_count).alias("added"),
        (size("previous_shelf") - shared_object_count).alias("removed"),
        shared_object_count.alias("kept"),
        (shared_facings / (total_facings - shared_facings)).alias("similarity"),
    )
