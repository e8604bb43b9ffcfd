"""Parse and validate bounding boxes and confidence scores from the recognition service."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, from_json, inline, when

# Numeric fields of the bounding box JSON object; y increases downwards.
CORNERS = ("x_min", "x_max", "y_min", "y_max")
BOX_FIELDS = (*CORNERS, "width", "height")


def parse_box(text: Column | str, fields: Sequence[str] = BOX_FIELDS) -> Column:
    """Parse bounding box JSON into a struct of the given numeric fields.

    Missing or quoted values become null. Malformed JSON never raises an error.
    """
    schema = ", ".join(f"{name} double" for name in fields)
    return from_json(text, schema, {"allowNonNumericNumbers": "false"})


def centre_columns() -> dict[str, Column]:
    """Return ``x_center`` and ``y_center`` expressions derived from the corner columns."""
    return {
        f"{axis}_center": (col(f"{axis}_min") + col(f"{axis}_max")) / 2 for axis in "xy"
    }


def with_box(detections: DataFrame, fields: Sequence[str] = BOX_FIELDS) -> DataFrame:
    """Add the parsed box fields and centre coordinates. ``fields`` must include the corners.

    The struct is flattened with a generator, which blocks predicate pushdown. Downstream filters
    on the corners therefore reuse the parsed values instead of reparsing the JSON per corner.
    """
    box = parse_box("bounding_box", fields)
    return detections.select("*", inline(array(box))).withColumns(centre_columns())


def side_length(axis: str) -> Column:
    """Return the distance between corners along ``x`` or ``y``, ignoring the reported size."""
    return col(f"{axis}_max") - col(f"{axis}_min")


def has_area() -> Column:
    """Check whether the corners give a positive width and height; null if a corner is missing."""
    return (col("x_max") > col("x_min")) & (col("y_max") > col("y_min"))


def valid_score() -> Column:
    """Return the score if it is in [0, 1], else null. The detector sends -1 for 'unknown'."""
    return when(col("score").between(0, 1), col("score"))
