"""Stitch a visit's overlapping photos into shelves using only their detections.

1. Find landmarks: pairs of different adjacent objects that occur exactly once in a photo. Photos
   from the same visit and fixture type are compared if they share a landmark.
2. Estimate a transform between two photos from the landmarks that agree on their alignment.
3. Match boxes by position within the overlapping region, refit the transform to those matches,
   and match the boxes again.
4. Accept the overlap if one shelf is far more likely than two similar shelves. Rare object
   sequences and small position offsets raise the log-odds; unmatched boxes in either photo
   lower them.
5. Chain accepted overlaps into shelves, each in the coordinate frame of its first photo.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    when,
)

from shelfline.functions.boxes import CORNERS, has_area, side_length
from shelfline.marts.catalog import OBJECT_ID
from shelfline.marts.recognitions import PHOTO_KEY
from shelfline.operators.hot_keys import join_copartitioned
from shelfline.operators.joins import semi_join, lookup, union_by_name
from shelfline.operators.measures import position
from shelfline.operators.picks import first_per_key, last_per_key, lowest_id_per_key
from shelfline.operators.scans import Scan, scan_groups
from shelfline.settings import Settings
from shelfline.shelves.frames import (
    VISIT_PHOTO_KEY,
    fit_transform,
    identity_transform,
    invert_transform,
    apply_transform,
    compute_shelf_frames,
)
from shelfline.shelves.rows import apply_to_placed_detections, with_left_neighbour
from shelfline.sources.scratch import materialize

# Minimum log-odds to accept an overlap, and the penalty for each unmatched box.
MIN_LOG_ODDS = 15.0
UNMATCHED_LOG_ODDS = -2.0
# Probability floor for a sequence, since stores repeat their product order across fixtures.
MIN_CHANCE = 0.15
MIN_AGREEMENT = 0.75
MAX_WIDTH_ERROR = 0.25
# Typical offset between matched boxes, in box widths, on the same shelf and on look-alike shelves.
SAME_SHELF_OFFSET, LOOK_ALIKE_OFFSET = 0.05, 0.15

_PHOTO_PAIR_KEY = ["visit_id", "earlier", "later"]
_CELL_KEY = ["x_cell", "y_cell"]
_VOTE_WIDTHS = 1.5
_FACINGS_PER_TILE = 256
_PHOTOS_PER_BATCH = 64
_SPOTS_PER_CELL = 10


def _prepare_facings(placed: DataFrame, scan: Scan) -> DataFrame:
    """Return valid boxes with their left neighbour and the ``extent`` of their photo's boxes."""
    boxes = with_left_neighbour(placed.filter(has_area()), scan)
    extent = {edge: (F.min if "min" in edge else F.max)(edge) for edge in CORNERS}
    extent |= {"facings": count("*"), "mean_width": avg(side_length("x"))}
    return scan.totals(
        boxes, PHOTO_KEY, **{f"photo_{name}": extent[name] for name in extent}
    ).select(
        *PHOTO_KEY,
        "inference_id",
        OBJECT_ID,
        "left_object",
        col("x_center").alias("x"),
        col("y_center").alias("y"),
        side_length("x").alias("width"),
        struct(*(col(f"photo_{name}").alias(name) for name in extent)).alias("extent"),
    )


def _compute_surprisal(facings: DataFrame) -> DataFrame:
    """Compute the surprisal, in nats, of each object given its left neighbour."""
    pair_counts = facings.groupBy("left_object", OBJECT_ID).count()
    # Smooth with a pseudocount so that a sequence seen only in these photos does not look common.
    probability = col("count") / (
        F.sum("count").over(Window.partitionBy("left_object")) + 20
    )
    surprisal = -log(greatest(probability, lit(MIN_CHANCE)))
    return materialize(
        pair_counts.select("left_object", OBJECT_ID, surprisal.alias("surprise"))
    )


def _match_landmarks(facings: DataFrame) -> DataFrame:
    """Pair each landmark (``here``) with the same landmark in every earlier photo (``there``).

    The self-join is batched to limit skew: each join key has at most one batch of photos per side.
    """
    landmark_key = ["visit_id", "left_object", OBJECT_ID]
    occurrence = struct("recognition_id", "subscene_type", "x", "y", "width", "extent")
    boundaries = facings.filter(col("left_object") != col(OBJECT_ID))
    landmarks = (
        boundaries.groupBy(*landmark_key, *PHOTO_KEY)
        .agg(count("*").alias("occurrences"), F.min(occurrence).alias("here"))
        .filter(col("occurrences") == 1)
    )
    numbered = scan_groups(
        landmarks, landmark_key, PHOTO_KEY, {"turn": position()}, sized_by=boundaries
    )
    batch_expr = ceil(col("turn") / _PHOTOS_PER_BATCH).alias("batch")
    batched = materialize(numbered.select(*landmark_key, "here", batch_expr))
    batch, first_batch = col("batch"), lit(1)
    hot_keys = (
        batched.filter(batch > first_batch)
        .groupBy(*landmark_key)
        .agg(F.max(batch).alias("last"))
    )
    earlier = lookup(batched, hot_keys, landmark_key).select(
        *landmark_key,
        col("here").alias("there"),
        batch.alias("earlier_batch"),
        explode(sequence(batch, coalesce("last", first_batch))).alias("later_batch"),
    )
    later = batched.select(
        *landmark_key,
        "here",
        batch.alias("later_batch"),
        explode(sequence(first_batch, batch)).alias("earlier_batch"),
    )
    matched = later.join(earlier, [*landmark_key, "earlier_batch", "later_batch"])
    matched = matched.filter("there.recognition_id < here.recognition_id")
    return matched.filter(
        "(here.subscene_type = there.subscene_type) IS NOT FALSE"
    ).selectExpr(
        "visit_id",
        "there.recognition_id AS earlier",
        "here.recognition_id AS later",
        "there.width / here.width AS zoom",
        "here",
        "there",
    )


def _propose_transforms(matches: DataFrame) -> DataFrame:
    """Estimate the later-to-earlier transform for each photo pair by landmark voting."""
    later_box = col("here")
    earlier_box = col("there")
    pair_window = Window.partitionBy(*_PHOTO_PAIR_KEY)
    votes = matches.withColumn("zoom", avg("zoom").over(pair_window))
    for axis in "xy":
        shift = earlier_box[axis] - col("zoom") * later_box[axis]
        cell = floor(shift / (_VOTE_WIDTHS * earlier_box["extent"]["mean_width"])).cast(
            "double"
        )
        votes = votes.withColumn(f"{axis}_cell", explode(array(cell, cell + 1)))
    candidates = votes.groupBy(*_PHOTO_PAIR_KEY, *_CELL_KEY).agg(
        count("*").alias("landmarks"),
        fit_transform(later_box, earlier_box).alias("transform"),
        F.min(earlier_box["extent"]).alias("earlier_extent"),
        F.min(later_box["extent"]).alias("later_extent"),
    )
    return last_per_key(candidates, _PHOTO_PAIR_KEY, ["landmarks", *_CELL_KEY]).drop(
        "landmarks", *_CELL_KEY
    )


def _tile(axis: str, coordinate: Column) -> Column:
    """Return a coordinate's tile index. Dense photos are tiled to limit joins to the overlap."""
    low = col(f"extent.{axis}_min")
    high = col(f"extent.{axis}_max")
    tile_count = ceil(sqrt(col("extent.facings") / _FACINGS_PER_TILE))
    return greatest(
        least(floor(tile_count * (coordinate - low) / (high - low)), tile_count - 1),
        lit(0),
    )


def _get_boxes_in_overlap(
    facings: DataFrame, proposals: DataFrame, side: str
) -> DataFrame:
    """Return the boxes of each pair's ``earlier`` or ``later`` photo within the other's extent."""
    other_side = "later" if side == "earlier" else "earlier"
    transform = col("transform")
    photo_pairs = proposals.select(
        *_PHOTO_PAIR_KEY,
        col(side).alias("recognition_id"),
        col(f"{side}_extent").alias("extent"),
        col(f"{other_side}_extent").alias("sight"),
        col("earlier_extent.mean_width").alias("unit"),
        (transform if side == "later" else invert_transform(transform)).alias(
            "to_other"
        ),
        (invert_transform(transform) if side == "later" else transform).alias("to_own"),
    )
    other_extent = col("sight")
    corners = [
        apply_transform(col("to_own"), other_extent[x], other_extent[y])
        for x in CORNERS[:2]
        for y in CORNERS[2:]
    ]
    for axis, coordinates in zip("xy", zip(*corners)):
        covered_tiles = sequence(
            _tile(axis, least(*coordinates)), _tile(axis, greatest(*coordinates))
        )
        photo_pairs = photo_pairs.withColumn(
            f"{axis}_tile", explode_outer(covered_tiles)
        )
        facings = facings.withColumn(f"{axis}_tile", _tile(axis, col(axis)))
    x, y = apply_transform(col("to_other"), col("x"), col("y"))
    boxes = facings.drop("extent").join(
        photo_pairs, [*VISIT_PHOTO_KEY, "x_tile", "y_tile"]
    )
    in_overlap = x.between(other_extent["x_min"], other_extent["x_max"]) & y.between(
        other_extent["y_min"], other_extent["y_max"]
    )
    columns = (
        "inference_id",
        OBJECT_ID,
        "left_object",
        "x",
        "y",
        "width",
        "unit",
        "to_other",
    )
    return boxes.filter(in_overlap).select(*_PHOTO_PAIR_KEY, *columns)


def _deduplicate_boxes(boxes: DataFrame) -> DataFrame:
    """Deduplicate boxes by object and grid position so that they match as a single facing."""
    grid_columns = {
        f"{axis}_spot": floor(_SPOTS_PER_CELL * col(axis) / col("unit"))
        for axis in "xy"
    }
    binned = boxes.drop("to_other").withColumns(grid_columns)
    return lowest_id_per_key(
        binned, [*_PHOTO_PAIR_KEY, OBJECT_ID, *grid_columns], "inference_id"
    )


def _match_boxes(earlier_boxes: DataFrame, later_boxes: DataFrame) -> DataFrame:
    """Match each later box (``here``) to an earlier one (``there``) within half a facing, if any."""
    box = struct("inference_id", OBJECT_ID, "left_object", "x", "y", "width")
    later_box = col("here")
    earlier_box = col("there")
    cell_size = col("unit")
    for axis in "xy":
        first_cell = floor(col(axis) / cell_size - 0.5)
        earlier_boxes = earlier_boxes.withColumn(
            f"{axis}_cell", explode(array(first_cell, first_cell + 1))
        )
    x, y = apply_transform(col("to_other"), later_box["x"], later_box["y"])
    later_boxes = later_boxes.withColumn("here", box).withColumns(
        {"x_cell": floor(x / cell_size), "y_cell": floor(y / cell_size)}
    )
    offset = F.abs(x - earlier_box["x"]) / earlier_box["width"]
    width_error = F.abs(
        col("to_other.zoom") * later_box["width"] / earlier_box["width"] - 1
    )
    is_close = (
        (offset < 0.5)
        & (F.abs(y - earlier_box["y"]) < cell_size / 2)
        & (width_error <= MAX_WIDTH_ERROR)
    )
    label_mismatch = (~later_box[OBJECT_ID].eqNullSafe(earlier_box[OBJECT_ID])).alias(
        "relabelled"
    )
    best_match = F.min(
        when(is_close, struct(label_mismatch, offset.alias("offset"), "there"))
    )
    candidates = later_boxes.join(
        earlier_boxes.select(*_PHOTO_PAIR_KEY, *_CELL_KEY, box.alias("there")),
        [*_PHOTO_PAIR_KEY, *_CELL_KEY],
        "left",
    )
    return (
        candidates.groupBy(*_PHOTO_PAIR_KEY, "here")
        .agg(best_match.alias("best"))
        .select(*_PHOTO_PAIR_KEY, "here", "best.*")
    )


def _match_photo_pairs(
    facings: DataFrame, proposals: DataFrame
) -> tuple[DataFrame, DataFrame]:
    earlier_boxes = materialize(
        _deduplicate_boxes(_get_boxes_in_overlap(facings, proposals, "earlier"))
    )
    return earlier_boxes, _match_boxes(
        earlier_boxes, _get_boxes_in_overlap(facings, proposals, "later")
    )


def _refit_transforms(proposals: DataFrame, matches: DataFrame) -> DataFrame:
    transform = fit_transform(col("here"), col("there")).alias("transform")
    refitted = (
        matches.filter(~col("relabelled")).groupBy(*_PHOTO_PAIR_KEY).agg(transform)
    )
    return proposals.drop("transform").join(refitted, _PHOTO_PAIR_KEY)


def _score_overlaps(
    earlier_boxes: DataFrame, matches: DataFrame, surprisals: DataFrame
) -> DataFrame:
    """Compute each photo pair's ``log_odds`` of a true overlap and its box ``agreement``."""
    offset_weight = (1 / SAME_SHELF_OFFSET**2 - 1 / LOOK_ALIKE_OFFSET**2) / 2
    offset_log_odds = (
        math.log(LOOK_ALIKE_OFFSET / SAME_SHELF_OFFSET)
        - offset_weight * F.min("offset") ** 2
    )
    same_label_matches = matches.filter(~col("relabelled")).select(
        *_PHOTO_PAIR_KEY, "offset", "there.*"
    )
    same_label_matches = lookup(
        same_label_matches, surprisals, ["left_object", OBJECT_ID], nulls_match=True
    )
    match_scores = same_label_matches.groupBy(*_PHOTO_PAIR_KEY, "inference_id").agg(
        greatest(F.max("surprise") + offset_log_odds, lit(UNMATCHED_LOG_ODDS)).alias(
            "evidence"
        )
    )
    matched_count = 2 * count("evidence")
    box_count = count("*") - count("evidence")
    pairs = union_by_name(
        [
            earlier_boxes.select(*_PHOTO_PAIR_KEY),
            matches.select(*_PHOTO_PAIR_KEY),
            match_scores,
        ]
    ).groupBy(*_PHOTO_PAIR_KEY)
    return pairs.agg(
        (F.sum("evidence") + UNMATCHED_LOG_ODDS * (box_count - matched_count)).alias(
            "log_odds"
        ),
        (matched_count / box_count).alias("agreement"),
    )


def stitch_photos(
    detections: DataFrame, photos: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per visit and valid box, with its coordinates on the stitched shelf.

    ``shelf_id`` is the shelf's lowest ``recognition_id``. A facing that appears in an earlier
    photo, under any label, is not ``counted``, and ``duplicate_of`` references that detection.
    """
    boxes = apply_to_placed_detections(detections, settings, _prepare_facings)
    facings = materialize(
        join_copartitioned(
            boxes, photos.select(*VISIT_PHOTO_KEY, "subscene_type"), PHOTO_KEY
        )
    )
    proposals = materialize(_propose_transforms(_match_landmarks(facings)))
    proposals = materialize(
        _refit_transforms(proposals, _match_photo_pairs(facings, proposals)[1])
    )
    earlier_boxes, matches = _match_photo_pairs(facings, proposals)
    matches = materialize(matches)
    meets_thresholds = (col("log_odds") >= MIN_LOG_ODDS) & (
        col("agreement") >= MIN_AGREEMENT
    )
    accepted = _score_overlaps(
        earlier_boxes, matches, _compute_surprisal(facings)
    ).filter(meets_thresholds)
    overlaps = materialize(
        proposals.select(*_PHOTO_PAIR_KEY, "transform").join(
            accepted, _PHOTO_PAIR_KEY, "left_semi"
        )
    )

    detection_key = ["visit_id", "inference_id"]
    accepted_matches = semi_join(
        matches.filter(col("there").isNotNull()), overlaps, _PHOTO_PAIR_KEY
    ).select(
        *_PHOTO_PAIR_KEY,
        "here.inference_id",
        col("there.inference_id").alias("duplicate_of"),
    )
    duplicates = first_per_key(accepted_matches, detection_key, ["earlier"]).select(
        *detection_key, "duplicate_of"
    )
    x, y = apply_transform(coalesce("frame", identity_transform()), col("x"), col("y"))
    with_frames = lookup(facings, compute_shelf_frames(overlaps), VISIT_PHOTO_KEY)
    return with_frames.join(duplicates, detection_key, "left").select(
        *detection_key,
        *PHOTO_KEY,
        OBJECT_ID,
        coalesce("shelf_id", "recognition_id").alias("shelf_id"),
        x.alias("shelf_x"),
        y.alias("shelf_y"),
        "duplicate_of",
        col("duplicate_of").isNull().alias("counted"),
    )
