"""Greedy non-maximum suppression (NMS): keep the most confident of heavily overlapping boxes.

The result for a box depends on all higher-ranked boxes, so a typical photo is processed with one
fold over its ranked boxes. Photos with many boxes (hot keys) are processed iteratively instead:
each tile finds which of its highest-ranked boxes are definitely kept, the boxes they suppress are
removed, and the rest carry over to the next iteration. Both paths match sequential NMS exactly.

The tile and cell grids rely on two properties of boxes with intersection over union (IoU) above
0.5: each contains the other's centre, and their side lengths differ by less than a factor of two.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
)

from shelfline.functions.boxes import CORNERS, has_area, side_length, with_box
from shelfline.marts.recognitions import PHOTO_KEY
from shelfline.operators.hot_keys import get_max_group_rows, split_hot_groups
from shelfline.operators.joins import lookup, union_by_name, filter_not_null
from shelfline.operators.kernels import find_definite_nms_survivors
from shelfline.operators.scans import apply_per_group
from shelfline.sources.scratch import materialize

IOU_THRESHOLD = 0.5
# The fold is quadratic in the number of boxes per photo.
MAX_FOLDED_BOXES = 1000
TILE_SIDE_IN_BOXES = 1024

_RANK_ORDER = ["doubt", "inference_id"]


def _build_box_struct() -> Column:
    """Build a box struct that sorts by rank."""
    return struct(*_RANK_ORDER, *CORNERS)


def _exceeds_iou_threshold(a: Column, b: Column) -> Column:
    def overlaps(axis: str) -> Column:
        return (a[f"{axis}_min"] < b[f"{axis}_max"]) & (
            b[f"{axis}_min"] < a[f"{axis}_max"]
        )

    def overlap_length(axis: str) -> Column:
        min_field = f"{axis}_min"
        max_field = f"{axis}_max"
        return least(a[max_field], b[max_field]) - greatest(a[min_field], b[min_field])

    def area(box: Column) -> Column:
        return (box["x_max"] - box["x_min"]) * (box["y_max"] - box["y_min"])

    intersection = overlap_length("x") * overlap_length("y")
    return (
        overlaps("x")
        & overlaps("y")
        & (intersection > IOU_THRESHOLD * (area(a) + area(b) - intersection))
    )


def _suppress_by_fold(boxes_df: DataFrame) -> DataFrame:
    def with_suppressor(box: Column, suppressor_id: Column) -> Column:
        return box.withField("suppressed_by", suppressor_id)

    def apply_nms_step(acc: Column, box: Column) -> Column:
        suppressors = F.filter(
            acc,
            lambda other: _exceeds_iou_threshold(other, box)
            & other["suppressed_by"].isNull(),
        )
        return concat(
            acc, array(with_suppressor(box, get(suppressors, 0)["inference_id"]))
        )

    initial_box = with_suppressor(_build_box_struct(), lit(None).cast("long"))
    photos_df = boxes_df.groupBy(*PHOTO_KEY).agg(
        sort_array(collect_list(initial_box)).alias("ranked")
    )
    return photos_df.select(
        *PHOTO_KEY, inline(aggregate("ranked", F.slice("ranked", 1, 0), apply_nms_step))
    )


def _explode_to_tiles(boxes_df: DataFrame, tile_side: int) -> DataFrame:
    """Return one row per box and tile it touches; ``at_home`` flags the tile with its centre."""
    grid_aggs = []
    for axis in "xy":
        # The second term keeps even the largest box within a few tiles.
        step = greatest(
            tile_side * avg(side_length(axis)), F.max(side_length(axis)) / 8
        )
        grid_aggs += [
            F.min(f"{axis}_min").alias(f"{axis}_origin"),
            step.alias(f"{axis}_step"),
        ]
    tiled_df = lookup(
        boxes_df,
        materialize(boxes_df.groupBy(*PHOTO_KEY).agg(*grid_aggs)),
        PHOTO_KEY,
        "inner",
    )
    is_center_tile = lit(True)
    for axis in "xy":
        first_tile, center_tile, last_tile = (
            floor(
                (col(f"{axis}_{suffix}") - col(f"{axis}_origin")) / col(f"{axis}_step")
            )
            for suffix in ("min", "center", "max")
        )
        tiled_df = tiled_df.withColumn(
            f"{axis}_tile", explode(sequence(first_tile, last_tile))
        )
        is_center_tile &= col(f"{axis}_tile") == center_tile
    return tiled_df.select(
        *PHOTO_KEY,
        "x_tile",
        "y_tile",
        *_RANK_ORDER,
        *CORNERS,
        is_center_tile.alias("at_home"),
    )


def _find_definitely_kept_boxes(pending_df: DataFrame, tile_side: int) -> DataFrame:
    """Return the pending boxes that this iteration can confirm as kept.

    The result is never empty, since a photo's highest-ranked pending box cannot be suppressed.
    """
    tile_key = [*PHOTO_KEY, "x_tile", "y_tile"]
    tiled_df = _explode_to_tiles(pending_df, tile_side)
    ranked_df = apply_per_group(
        tiled_df,
        tile_key,
        lambda df, scan: scan.number(df, tile_key, _RANK_ORDER, "rank"),
    )
    top_ranked_df = ranked_df.filter(
        col("rank") <= get_max_group_rows(pending_df.sparkSession)
    )
    kept_ids_df = top_ranked_df.groupBy(*tile_key).applyInArrow(
        lambda tile_boxes: find_definite_nms_survivors(tile_boxes, IOU_THRESHOLD),
        "inference_id long",
    )
    return materialize(pending_df.join(kept_ids_df, "inference_id", "left_semi"))


def _find_suppressors(boxes_df: DataFrame, kept_df: DataFrame) -> DataFrame:
    """For each box, find the highest-ranked other kept box above the IoU threshold, if any.

    Boxes are bucketed by size class and the grid cell containing their centre. Kept boxes have
    limited overlap, so only a bounded number of them intersect any one cell.
    """
    candidates_df = kept_df.withColumn("rival", _build_box_struct())
    bucketed_df = boxes_df.withColumn("box", _build_box_struct())
    for axis in "xy":
        size_class = floor(log2(side_length(axis)))
        first_cell, center_cell, last_cell = (
            floor(col(f"{axis}_{suffix}") / F.pow(2.0, col(f"{axis}_class") + 1))
            for suffix in ("min", "center", "max")
        )
        bucketed_df = bucketed_df.withColumn(f"{axis}_class", size_class).withColumn(
            f"{axis}_cell", center_cell
        )
        adjacent_classes = sequence(size_class - 1, size_class + 1)
        candidates_df = candidates_df.withColumn(
            f"{axis}_class", explode(adjacent_classes)
        )
        candidates_df = candidates_df.withColumn(
            f"{axis}_cell", explode(sequence(first_cell, last_cell))
        )
    cell_key = [*PHOTO_KEY, "x_class", "x_cell", "y_class", "y_cell"]
    box, candidate = col("box"), col("rival")
    return (
        bucketed_df.join(
            materialize(candidates_df.select(*cell_key, "rival")), cell_key
        )
        .filter(
            _exceeds_iou_threshold(box, candidate)
            & (box["inference_id"] != candidate["inference_id"])
        )
        .groupBy("inference_id")
        .agg(F.min(candidate)["inference_id"].alias("suppressed_by"))
    )


def _suppress_iteratively(boxes_df: DataFrame, tile_side: int) -> DataFrame:
    pending_df = boxes_df
    kept_dfs = [boxes_df.limit(0)]
    while not pending_df.isEmpty():
        kept_dfs.append(_find_definitely_kept_boxes(pending_df, tile_side))
        resolved_df = union_by_name(
            [kept_dfs[-1], _find_suppressors(pending_df, kept_dfs[-1])]
        )
        pending_df = materialize(
            pending_df.join(resolved_df, "inference_id", "left_anti")
        )
    return boxes_df.join(
        _find_suppressors(boxes_df, union_by_name(kept_dfs)), "inference_id", "left"
    )


def _select_valid_boxes(scored_df: DataFrame) -> DataFrame:
    boxes_df = (
        with_box(scored_df, CORNERS)
        .filter(has_area())
        .withColumn("doubt", 0 - col("score"))
    )
    return boxes_df.select(*PHOTO_KEY, *_RANK_ORDER, *CORNERS, "x_center", "y_center")


def suppress_overlaps(
    detections_df: DataFrame, tile_side: int = TILE_SIDE_IN_BOXES
) -> DataFrame:
    """Compute ``kept`` and ``suppressed_by`` for detections with a photo, valid score and box."""
    scored_df = filter_not_null(detections_df, *PHOTO_KEY).filter(
        col("score").between(0, 1)
    )
    max_boxes = min(MAX_FOLDED_BOXES, get_max_group_rows(detections_df.sparkSession))
    regular_df, hot_df = split_hot_groups(scored_df, PHOTO_KEY, limit=max_boxes)
    result_dfs = [_suppress_by_fold(_select_valid_boxes(regular_df))]
    if hot_df is not None:
        result_dfs.append(
            _suppress_iteratively(materialize(_select_valid_boxes(hot_df)), tile_side)
        )
    is_kept = col("suppressed_by").isNull().alias("kept")
    return union_by_name(result_dfs).select(
        "inference_id", *PHOTO_KEY, is_kept, "suppressed_by"
    )
