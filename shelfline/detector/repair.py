"""Repair bounding boxes that fail the quarantine checks.

Most only have formatting errors: quoted numbers, uppercase keys, swapped corners, missing sizes,
or JSON that is truncated after the required fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, regexp_extract, when

from shelfline.detector.screening import classify_box_fault
from shelfline.functions.boxes import BOX_FIELDS, CORNERS, has_area, with_box
from shelfline.operators.joins import filter_not_null

# Require a trailing delimiter, since a number at the end of the string may be truncated.
_NUMERIC_VALUE_PATTERN = r'\s*:\s*"?([-+.0-9e]+)"?\s*[,}]'


def _extract_box_field(name: str) -> Column:
    return regexp_extract(
        "bounding_box", f'(?i)"{name}"{_NUMERIC_VALUE_PATTERN}', 1
    ).try_cast("double")


def _edges(axis: str, size_col: str) -> dict[str, Column]:
    """Return the ordered min and max edges on an axis. The size only fills in a missing edge."""
    min_col, max_col = f"{axis}_min", f"{axis}_max"
    bounds = coalesce(min_col, col(max_col) - F.abs(size_col)), coalesce(
        max_col, col(min_col) + F.abs(size_col)
    )
    return {min_col: least(*bounds), max_col: greatest(*bounds)}


def repair_boxes(detections_df: DataFrame) -> DataFrame:
    """Return each invalid box with its ``fault`` and corners (null unless ``repaired``)."""
    invalid_df = filter_not_null(
        with_box(detections_df).withColumn("fault", classify_box_fault()), "fault"
    )
    reparsed_df = invalid_df.withColumns(
        {name: coalesce(name, _extract_box_field(name)) for name in BOX_FIELDS}
    )
    return reparsed_df.withColumns(_edges("x", "width") | _edges("y", "height")).select(
        "inference_id",
        "recognition_id",
        "fault",
        has_area().eqNullSafe(True).alias("repaired"),
        *(when(has_area(), col(name)).alias(name) for name in CORNERS),
    )
