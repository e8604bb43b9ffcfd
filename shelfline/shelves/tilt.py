"""Tilt correction for shelf row assignment.

In a tilted photo the end of one shelf lines up with the start of the next, so the recognition
mart merges both into one row. Two adjacent facings of the same object give an estimate of their
shelf's slope. Each photo is corrected by the median of those slopes before its rows are reassigned,
provided that the slope is statistically significant and the vertical shift across the photo's
width is at least half the row tolerance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan,
    col,
    count,
    degrees,
    lit,
    nvl2,
    sqrt,
    stddev,
    try_divide,
    when,
    zeroifnull,
)

from shelfline.functions.boxes import has_area, side_length
from shelfline.marts.catalog import OBJECT_ID
from shelfline.marts.recognitions import (
    PHOTO_KEY,
    parse_boxes,
    place,
    row_tolerance,
    shelf_row_label,
    with_median_height,
)
from shelfline.operators.joins import filter_not_null
from shelfline.operators.measures import previous
from shelfline.operators.scans import Scan, apply_per_group
from shelfline.settings import Settings

# A slope must be this many standard errors from 0 to be distinguished from bounding box noise.
MIN_STANDARD_ERRORS = 3


def _left_neighbour_slope() -> Column:
    """Return the slope between two boxes' bottom edges, or null if they are not adjacent."""
    dx = col("x_center") - col("left_x")
    dy = col("y_max") - col("left_base")
    is_adjacent = dx.between(0.5 * side_length("x"), 1.5 * side_length("x")) & (
        F.abs(dy) < 0.5 * side_length("y")
    )
    return when(col(OBJECT_ID).isNotNull() & has_area() & is_adjacent, dy / dx)


def _with_tilt(boxes: DataFrame, scan: Scan, settings: Settings) -> DataFrame:
    """Add the photo's slope as ``tilt``, or null if the photo is considered level."""
    lag_measures = {"left_x": previous("x_center"), "left_base": previous("y_max")}
    paired = scan(
        boxes, [*PHOTO_KEY, OBJECT_ID], ["x_center", "inference_id"], lag_measures
    )
    with_slopes = paired.select(*boxes.columns, _left_neighbour_slope().alias("slope"))
    with_stats = scan.totals(
        with_slopes,
        PHOTO_KEY,
        pairs=count("slope"),
        scatter=stddev("slope"),
        leftmost=F.min("x_center"),
        rightmost=F.max("x_center"),
    )
    with_medians = with_median_height(
        scan.lower_median(with_stats, PHOTO_KEY, "slope", "tilt"), scan
    )
    pair_count, tilt = col("pairs"), col("tilt")
    # As in a t-test, raise the threshold for small samples, whose standard deviation is uncertain.
    critical_value = MIN_STANDARD_ERRORS * (1 + try_divide(lit(4), pair_count - 1))
    is_significant = F.abs(tilt) * sqrt(pair_count) > critical_value * col("scatter")
    is_large_enough = (
        F.abs(tilt) * (col("rightmost") - col("leftmost"))
        >= row_tolerance(settings) / 2
    )
    return with_medians.select(
        *boxes.columns, when(is_significant & is_large_enough, tilt).alias("tilt")
    )


def place_with_tilt_correction(detections: DataFrame, settings: Settings) -> DataFrame:
    """Return each detection's tilt-corrected row and position; level photos are unchanged."""

    def correct_and_place(boxes: DataFrame, scan: Scan) -> DataFrame:
        y_offset = nvl2("tilt", col("tilt") * col("x_center"), lit(0.0))
        boxes_with_tilt = _with_tilt(boxes, scan, settings)
        return place(
            boxes_with_tilt.withColumn("y_center", col("y_center") - y_offset),
            scan,
            settings,
        )

    photo_detections = filter_not_null(detections, *PHOTO_KEY)
    return apply_per_group(
        photo_detections, PHOTO_KEY, correct_and_place, prepare=parse_boxes
    ).select(
        "inference_id",
        *PHOTO_KEY,
        OBJECT_ID,
        degrees(atan(zeroifnull("tilt"))).alias("tilt_deg"),
        shelf_row_label(),
        "shelf_position",
    )
