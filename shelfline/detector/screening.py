"""Data quality checks that identify detections and images unfit for reporting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    trim,
    try_divide,
    when,
)

from shelfline.functions.boxes import (
    BOX_FIELDS,
    has_area,
    side_length,
    valid_score,
    with_box,
)
from shelfline.functions.clock import week_start
from shelfline.marts.catalog import get_library_objects, get_products
from shelfline.operators.joins import anti_join, lookup, filter_not_null
from shelfline.sources.scratch import materialize
from shelfline.sources.warehouse import TABLE_NAME_COLUMN, Warehouse

ACCEPTED = "detections_accepted"
QUARANTINED = "detections_quarantined"

# Maximum difference between a reported width or height and the value derived from the corners.
SIZE_TOLERANCE = 1


def _has_size_mismatch(size_col: str, axis: str) -> Column:
    return F.abs(col(size_col) - side_length(axis)) > SIZE_TOLERANCE


def classify_box_fault() -> Column:
    """Return the first validation failure of a parsed box, or null if the box is valid."""
    null_count = sum(col(name).isNull().cast("int") for name in BOX_FIELDS)
    return (
        when(null_count == len(BOX_FIELDS), "no_box")
        .when(null_count > 0, "incomplete")
        .when(~has_area(), "no_area")
        .when(
            _has_size_mismatch("width", "x") | _has_size_mismatch("height", "y"),
            "size_mismatch",
        )
    )


def with_rejection_reason(
    detections_df: DataFrame, recognitions_df: DataFrame
) -> DataFrame:
    """Add a ``reason`` column with each detection's first failed check, or null if all pass.

    Orphaned recognition ids are computed first. There are usually few enough to broadcast, which
    avoids shuffling the detections and their JSON strings.
    """
    referenced_ids_df = detections_df.select("recognition_id").distinct()
    orphan_ids_df = materialize(
        referenced_ids_df.join(recognitions_df, "recognition_id", "left_anti")
    )
    reason = classify_box_fault().when(valid_score().isNull(), "bad_score")
    reason = reason.when(col("orphaned"), "no_photo")
    orphan_flags_df = orphan_ids_df.withColumn("orphaned", lit(True))
    parsed_df = with_box(
        lookup(detections_df, orphan_flags_df, "recognition_id", nulls_match=True)
    )
    return parsed_df.select(*detections_df.columns, reason.alias("reason"))


def quarantine_detections(
    warehouse: Warehouse, detections_df: DataFrame, recognitions_df: DataFrame
) -> DataFrame:
    """Split detections into accepted and quarantined tables, and return the quarantined rows.

    A single write populates both, so each box is parsed once and each row is stored exactly once.
    """
    columns_by_table = {
        ACCEPTED: detections_df.columns,
        QUARANTINED: [
            "inference_id",
            "recognition_id",
            "score",
            "bounding_box",
            "reason",
        ],
    }
    target_table = when(col("reason").isNull(), ACCEPTED).otherwise(QUARANTINED)
    routed_df = with_rejection_reason(detections_df, recognitions_df).withColumn(
        TABLE_NAME_COLUMN, target_table
    )
    warehouse.overwrite_together(list(columns_by_table), routed_df, columns_by_table)
    return warehouse.read(QUARANTINED)


def find_unmapped_objects(
    detections_df: DataFrame, catalog_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return detected objects that are missing from the product mart, with the reason."""
    mapped_ids_df = products_df.select("library_object_id").distinct()
    unmapped_df = (
        anti_join(
            filter_not_null(detections_df, "library_object_id"),
            mapped_ids_df,
            "library_object_id",
        )
        .groupBy("library_object_id")
        .agg(
            count("*").alias("detections"),
            count_distinct("recognition_id").alias("photos"),
        )
    )
    product_counts_df = (
        get_products(catalog_df)
        .groupBy("object_name")
        .agg(count("*").alias("products"))
    )
    library_df = (
        get_library_objects(catalog_df)
        .join(product_counts_df, "object_name", "left")
        .fillna({"products": 0})
    )
    reason = (
        when(col("products").isNull(), "not_in_library")
        .when(col("products") == 0, "no_product")
        .otherwise("no_active_question")
    )
    return unmapped_df.join(library_df, "library_object_id", "left").select(
        "library_object_id",
        "object_name",
        reason.alias("reason"),
        "detections",
        "photos",
    )


def count_weekly_outcomes(images_df: DataFrame, visits_df: DataFrame) -> DataFrame:
    visit_images_df = lookup(
        images_df, visits_df.select("visit_id", "created_at_ts"), "visit_id", "inner"
    )
    approved_count = count_if(col("is_approved"))
    return visit_images_df.groupBy(
        week_start(col("created_at_ts")).alias("week_start"),
        nullif(trim("scene_category"), lit("")).alias("scene_category"),
    ).agg(
        count("*").alias("images"),
        count("labeled_url").alias("labeled"),
        approved_count.alias("approved"),
        count_if(~col("is_approved")).alias("rejected"),
        try_divide(approved_count, count("is_approved")).alias("approval_rate"),
    )
