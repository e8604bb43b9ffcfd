"""Compute the vertical tolerance that separates shelf rows, and evaluate alternative factors."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline_outer,
    lit,
    struct,
)

from shelfline.functions.boxes import parse_box
from shelfline.functions.counts import sum_or_zero
from shelfline.marts.recognitions import (
    PHOTO_KEY,
    TOP_DOWN_ORDER,
    apply_per_photo,
    row_tolerance,
    with_median_height,
)
from shelfline.operators.joins import filter_not_null
from shelfline.operators.measures import following, previous
from shelfline.operators.scans import Scan, apply_per_group
from shelfline.settings import Settings

SWEPT_FACTORS = (0.4, 0.5, 0.6, 0.75, 1.0)


def _summarize_heights(boxes: DataFrame, scan: Scan) -> DataFrame:
    photos = with_median_height(boxes, scan).groupBy(*PHOTO_KEY)
    return photos.agg(
        count("*").alias("detections"),
        count("height").alias("heights"),
        F.max("median_height").alias("median_height"),
    )


def _extract_heights(detections: DataFrame) -> DataFrame:
    return detections.select(
        *PHOTO_KEY, parse_box("bounding_box", ["height"])["height"].alias("height")
    )


def compute_photo_tolerances(detections: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per photo with its counts, median box height and resulting row tolerance."""
    photos = apply_per_group(
        detections, PHOTO_KEY, _summarize_heights, prepare=_extract_heights
    )
    return photos.withColumn("row_tolerance", row_tolerance(settings))


def sweep_tolerance_factors(
    detections: DataFrame, settings: Settings, factors: Sequence[float] = SWEPT_FACTORS
) -> DataFrame:
    """Return one summary row per factor, comparing it with the configured factor.

    The gaps above and below a box do not depend on the factor, so all factors share one sort.
    """

    def is_row_boundary(upper_col: str, lower_col: str, factor: float) -> Column:
        tolerance = row_tolerance(replace(settings, row_tolerance_factor=factor))
        return coalesce(col(lower_col) - col(upper_col) > tolerance, lit(True))

    def count_shelf_rows(factor: float) -> Column:
        starts_row = is_row_boundary("above", "y_center", factor)
        ends_row = is_row_boundary("y_center", "below", factor)
        return struct(
            count_if(starts_row).alias("rows"),
            count_if(starts_row & ends_row).alias("single"),
        )

    def count_rows_per_photo(boxes: DataFrame, scan: Scan) -> DataFrame:
        parsed_boxes = filter_not_null(with_median_height(boxes, scan), "y_center")
        neighbours = {"above": previous("y_center"), "below": following("y_center")}
        photos = scan(parsed_boxes, PHOTO_KEY, TOP_DOWN_ORDER, neighbours).groupBy(
            *PHOTO_KEY
        )
        return photos.agg(
            count_shelf_rows(settings.row_tolerance_factor).alias("configured"),
            array(*map(count_shelf_rows, factors)).alias("tried"),
        )

    def summarize_factor(index: int, factor: float) -> Column:
        row_counts = col("tried")[index]
        return struct(
            lit(round(100 * factor)).alias("factor_pct"),
            count("*").alias("photos"),
            sum_or_zero(row_counts["rows"]).alias("shelf_rows"),
            sum_or_zero(row_counts["single"]).alias("single_rows"),
            count_if(row_counts["rows"] != col("configured.rows")).alias(
                "changed_photos"
            ),
        )

    photos = apply_per_photo(
        filter_not_null(detections, *PHOTO_KEY), count_rows_per_photo
    )
    summaries = array(
        *(summarize_factor(index, factor) for index, factor in enumerate(factors))
    )
    return photos.agg(summaries.alias("summaries")).select(inline_outer("summaries"))
