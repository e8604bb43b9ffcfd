"""Assign each detection a shelf row within its photo and a position within that row.

Photos are keyed by ``recognition_id``; detections with a null key are treated as one photo.
Consecutive boxes share a row if the vertical gap between their centres is within the photo's
tolerance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, greatest, lit

from shelfline.functions.boxes import CORNERS, with_box
from shelfline.operators.scans import GroupTransform, Scan, apply_per_group
from shelfline.settings import Settings

PHOTO_KEY = ["recognition_id"]
SHELF_ROW_KEY = ["recognition_id", "row_index"]
TOP_DOWN_ORDER = ["y_center", "x_center", "inference_id"]
LEFT_TO_RIGHT_ORDER = ["x_min", "x_center", "inference_id"]

RECOGNITIONS_SCHEMA = (
    "inference_id bigint, recognition_id bigint, event_id bigint, library_object_id bigint,"
    " score double, shelf_row string, shelf_position int"
)


def parse_boxes(detections: DataFrame) -> DataFrame:
    """Replace the bounding box JSON with the numeric columns needed to assign shelf positions."""
    return with_box(detections, (*CORNERS, "height")).drop("bounding_box")


def apply_per_photo(detections: DataFrame, transform: GroupTransform) -> DataFrame:
    """Shuffle the boxes by photo once and apply ``transform`` to all photos.

    Boxes that are still JSON are parsed first, to shuffle numeric columns rather than strings.
    """
    if "bounding_box" in detections.columns:
        return apply_per_group(
            detections, PHOTO_KEY, transform, prepare=parse_boxes, order=TOP_DOWN_ORDER
        )
    return apply_per_group(detections, PHOTO_KEY, transform, order=TOP_DOWN_ORDER)


def row_tolerance(settings: Settings) -> Column:
    """Return the vertical gap above which a new shelf row starts, based on ``median_height``."""
    scaled_height = col("median_height") * settings.row_tolerance_factor
    return greatest(scaled_height, lit(float(settings.min_row_tolerance)))


def shelf_row_label() -> Column:
    """Format the ``row_index`` column as ``r0``, ``r1`` and so on."""
    return concat(lit("r"), col("row_index").cast("string")).alias("shelf_row")


def with_median_height(boxes: DataFrame, scan: Scan) -> DataFrame:
    """Add each photo's median box height, which is robust to outliers."""
    return scan.lower_median(boxes, PHOTO_KEY, "height", "median_height")


def place(boxes: DataFrame, scan: Scan, settings: Settings) -> DataFrame:
    """Add ``row_index`` (0-based from the top) and ``shelf_position`` (1-based from the left).

    Unparseable boxes sort first, each in its own row.
    """
    with_median = with_median_height(boxes, scan)
    clustered = scan.cluster(
        with_median, PHOTO_KEY, TOP_DOWN_ORDER, row_tolerance(settings), "row_index"
    )
    positioned = scan.number(
        clustered, SHELF_ROW_KEY, LEFT_TO_RIGHT_ORDER, "shelf_position"
    )
    return positioned.withColumn("shelf_position", col("shelf_position").cast("int"))


def clean_recognitions(
    detections: DataFrame, recognitions: DataFrame, settings: Settings
) -> DataFrame:
    """Return every detection with its upload event, shelf row and position in that row."""
    events = recognitions.select(*PHOTO_KEY, "event_id")

    def add_position_and_event(boxes: DataFrame, scan: Scan) -> DataFrame:
        return scan.attach(place(boxes, scan, settings), events, PHOTO_KEY, "left")

    return apply_per_photo(detections, add_position_and_event).select(
        "inference_id",
        "recognition_id",
        "event_id",
        "library_object_id",
        "score",
        shelf_row_label(),
        "shelf_position",
    )
