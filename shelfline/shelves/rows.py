"""Shelf row layout analyses. Each one shares a shuffle with the placement step."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    floor,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
)

from shelfline.functions.boxes import has_area, side_length
from shelfline.marts.catalog import OBJECT_ID
from shelfline.marts.recognitions import (
    LEFT_TO_RIGHT_ORDER,
    PHOTO_KEY,
    SHELF_ROW_KEY,
    apply_per_photo,
    place,
    shelf_row_label,
)
from shelfline.operators.joins import semi_join, union_by_name, filter_not_null
from shelfline.operators.measures import previous, running_max
from shelfline.operators.runs import run_length_encode
from shelfline.operators.scans import GroupTransform, Scan, SlicedScan
from shelfline.settings import Settings
from shelfline.sources.scratch import materialize

FACINGS_PER_PIECE = 4096


def apply_to_placed_detections(
    detections: DataFrame, settings: Settings, transform: GroupTransform
) -> DataFrame:
    """Apply ``transform`` to the placed detections with a non-null photo key and ``y_center``."""

    def place_and_transform(boxes: DataFrame, scan: Scan) -> DataFrame:
        return transform(
            filter_not_null(place(boxes, scan, settings), "y_center"), scan
        )

    return apply_per_photo(filter_not_null(detections, *PHOTO_KEY), place_and_transform)


def with_shelf_level(facings: DataFrame, scan: Scan) -> DataFrame:
    """Add ``shelf_level``, numbered from 1 at the top, skipping rows of unparseable boxes."""
    with_top_row = scan.totals(facings, PHOTO_KEY, top_row=F.min("row_index"))
    level = col("row_index") - col("top_row") + 1
    return with_top_row.withColumn("shelf_level", level.cast("int")).drop("top_row")


def with_left_neighbour(facings: DataFrame, scan: Scan) -> DataFrame:
    return scan(
        facings,
        SHELF_ROW_KEY,
        LEFT_TO_RIGHT_ORDER,
        {"left_object": previous(OBJECT_ID)},
    )


def _aggregate_row_facings(facings: DataFrame, *parts: Column) -> DataFrame:
    entry = struct(
        "shelf_position",
        coalesce(col(OBJECT_ID).cast("string"), lit("?")).alias("text"),
    )
    return facings.groupBy(*SHELF_ROW_KEY, *parts).agg(
        count("*").alias("facings"),
        collect_set(OBJECT_ID).alias("objects"),
        F.min("x_min").alias("x_from"),
        F.max("x_max").alias("x_to"),
        array_join(sort_array(collect_list(entry))["text"], ",").alias("text"),
    )


def _pieces(facings: DataFrame) -> DataFrame:
    """Pre-aggregate long rows in chunks, so the final aggregation collects strings, not facings."""
    return _aggregate_row_facings(
        facings, floor(col("shelf_position") / FACINGS_PER_PIECE).alias("piece")
    )


def _format_layouts(shelf_rows: DataFrame) -> DataFrame:
    object_count = size("objects").cast("long").alias("objects")
    layout = col("text").alias("layout")
    return shelf_rows.select(
        *PHOTO_KEY, shelf_row_label(), "facings", object_count, "x_from", "x_to", layout
    )


def _assemble_layouts(chunks: DataFrame) -> DataFrame:
    sorted_chunks = sort_array(collect_list(struct("piece", "text")))
    shelf_rows = chunks.groupBy(*SHELF_ROW_KEY).agg(
        F.sum("facings").alias("facings"),
        array_distinct(flatten(collect_list("objects"))).alias("objects"),
        F.min("x_from").alias("x_from"),
        F.max("x_to").alias("x_to"),
        array_join(sorted_chunks["text"], ",").alias("text"),
    )
    return _format_layouts(shelf_rows)


def build_row_layouts(detections: DataFrame, settings: Settings) -> DataFrame:
    def build_layouts(facings: DataFrame, scan: Scan) -> DataFrame:
        is_skewed = isinstance(scan, SlicedScan)
        return (
            _assemble_layouts(_pieces(facings))
            if is_skewed
            else _format_layouts(_aggregate_row_facings(facings))
        )

    return apply_to_placed_detections(detections, settings, build_layouts)


def _pieces_with_row_length(facings: DataFrame, scan: Scan) -> DataFrame:
    return scan.totals(_pieces(facings), SHELF_ROW_KEY, length=F.sum("facings"))


def find_common_layouts(
    detections: DataFrame, settings: Settings, one_in: int = 1000
) -> DataFrame:
    """Return the layouts found on at least one in ``one_in`` rows with two or more facings.

    Counts are exact because they are pre-aggregated and cheap compared with placement. A layout
    can only be common if its length is, so oversized outlier rows are pruned before assembly.
    """
    length = col("length")
    chunks = apply_to_placed_detections(detections, settings, _pieces_with_row_length)
    chunks = materialize(chunks.filter(length >= 2))
    first_chunks = chunks.filter(col("piece") == 0)
    total_rows = first_chunks.count()

    def find_frequent_values(candidates: DataFrame, column: str) -> DataFrame:
        return (
            candidates.groupBy(column)
            .count()
            .filter(col("count") * one_in >= total_rows)
        )

    short_layouts = first_chunks.filter(length < FACINGS_PER_PIECE).select(
        col("text").alias("layout")
    )
    long_row_chunks = chunks.filter(length >= FACINGS_PER_PIECE)
    layouts = union_by_name(
        [
            short_layouts,
            _assemble_layouts(
                semi_join(
                    long_row_chunks,
                    find_frequent_values(first_chunks, "length"),
                    "length",
                )
            ),
        ]
    )
    layout_counts = find_frequent_values(layouts, "layout").withColumnRenamed(
        "count", "estimated_rows"
    )
    return layout_counts.withColumn("total_rows", lit(total_rows).cast("long"))


def _compute_blocks(facings: DataFrame, scan: Scan) -> DataFrame:
    blocks = filter_not_null(
        run_length_encode(facings, scan, SHELF_ROW_KEY, ["shelf_position"], OBJECT_ID),
        OBJECT_ID,
    )
    return scan.totals(
        blocks, [*PHOTO_KEY, OBJECT_ID], object_blocks=count("*")
    ).select(
        *PHOTO_KEY,
        shelf_row_label(),
        col("run_start").alias("first_position"),
        OBJECT_ID,
        col("run_length").alias("facings"),
        "object_blocks",
    )


def find_product_blocks(detections: DataFrame, settings: Settings) -> DataFrame:
    return apply_to_placed_detections(detections, settings, _compute_blocks)


def _compute_gaps(facings: DataFrame, scan: Scan) -> DataFrame:
    boxes = facings.filter(has_area()).withColumn("span", side_length("x"))
    boxes = scan.lower_median(boxes, SHELF_ROW_KEY, "span", "typical_span")
    # Use a running max rather than the previous box's edge: a wide box can extend past later ones.
    measures = {"gap_from": running_max("x_max", inclusive=False)}
    boxes = scan(boxes, SHELF_ROW_KEY, LEFT_TO_RIGHT_ORDER, measures)
    gap = col("x_min") - col("gap_from")
    return boxes.filter(gap >= col("typical_span")).select(
        "inference_id",
        *PHOTO_KEY,
        shelf_row_label(),
        "gap_from",
        col("x_min").alias("gap_to"),
        floor(gap / col("typical_span")).alias("missing_facings"),
    )


def find_empty_gaps(detections: DataFrame, settings: Settings) -> DataFrame:
    return apply_to_placed_detections(detections, settings, _compute_gaps)


def _count_adjacent_pairs(facings: DataFrame, scan: Scan) -> DataFrame:
    left = col("left_object")
    right = col(OBJECT_ID)
    pair = least(left, right).alias("object_a"), greatest(left, right).alias("object_b")
    return (
        with_left_neighbour(facings, scan)
        .filter(left != right)
        .groupBy(*PHOTO_KEY, *pair)
        .agg(count("*").alias("touches"), count_if(left < right).alias("a_left"))
    )


def count_neighbours(detections: DataFrame, settings: Settings) -> DataFrame:
    pairs = apply_to_placed_detections(
        detections, settings, _count_adjacent_pairs
    ).groupBy("object_a", "object_b")
    return pairs.agg(
        F.sum("touches").alias("touches"),
        F.sum("a_left").alias("a_left"),
        count("*").alias("photos"),
    )


def compute_level_shares(detections: DataFrame, settings: Settings) -> DataFrame:
    facings = filter_not_null(
        apply_to_placed_detections(detections, settings, with_shelf_level), OBJECT_ID
    )
    level_counts = facings.groupBy(OBJECT_ID, "shelf_level").agg(
        count("*").alias("facings")
    )
    total_facings = F.sum("facings").over(Window.partitionBy(OBJECT_ID))
    return level_counts.withColumn("share", col("facings") / total_facings)
