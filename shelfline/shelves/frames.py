"""Affine transforms between photos, and their composition into a shelf-wide coordinate frame.

A transform is a struct that maps ``(px, py)`` to ``(zoom * px + x, zoom * py + slope * px + y)``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    lit,
    sqrt,
    struct,
    var_pop,
)

from shelfline.operators.joins import lookup
from shelfline.operators.picks import first_per_key
from shelfline.sources.scratch import materialize

VISIT_PHOTO_KEY = ["visit_id", "recognition_id"]


def _make_transform(zoom: Column, slope: Column, x: Column, y: Column) -> Column:
    return struct(zoom.alias("zoom"), slope.alias("slope"), x.alias("x"), y.alias("y"))


def identity_transform() -> Column:
    return _make_transform(*map(lit, (1.0, 0.0, 0.0, 0.0)))


def apply_transform(transform: Column, x: Column, y: Column) -> tuple[Column, Column]:
    zoom = transform["zoom"]
    return zoom * x + transform["x"], zoom * y + transform["slope"] * x + transform["y"]


def invert_transform(transform: Column) -> Column:
    zoom = 1 / transform["zoom"]
    slope = -transform["slope"] * zoom * zoom
    x, y = transform["x"], transform["y"]
    return _make_transform(zoom, slope, -zoom * x, -zoom * y - slope * x)


def _after(outer: Column, inner: Column) -> Column:
    slope = outer["zoom"] * inner["slope"] + outer["slope"] * inner["zoom"]
    return _make_transform(
        outer["zoom"] * inner["zoom"],
        slope,
        *apply_transform(outer, inner["x"], inner["y"]),
    )


def fit_transform(source: Column, target: Column) -> Column:
    """Return an aggregate that fits a least-squares transform from ``source`` to ``target`` boxes.

    If the boxes are too close together for a stable fit, the zoom falls back to the ratio of their
    widths and the slope to 0.
    """
    prior = avg(source["width"]) ** 2
    regularized_variance = var_pop(source["x"]) + var_pop(source["y"]) + prior
    zoom = sqrt(
        (var_pop(target["x"]) + var_pop(target["y"]) + avg(target["width"]) ** 2)
        / regularized_variance
    )
    residual_covariance = covar_pop(source["x"], target["y"]) - zoom * covar_pop(
        source["x"], source["y"]
    )
    slope = residual_covariance / (var_pop(source["x"]) + prior)
    mean_x = avg(source["x"])
    mean_y = avg(source["y"])
    translation = (
        avg(target["x"]) - zoom * mean_x,
        avg(target["y"]) - zoom * mean_y - slope * mean_x,
    )
    return _make_transform(zoom, slope, *translation)


def _rebase_frames(frames: DataFrame, merges: DataFrame) -> DataFrame:
    """Reassign each merged shelf's photos to ``target``, composing their frames with ``move``."""
    return lookup(frames, merges, ["visit_id", "shelf_id"]).select(
        *VISIT_PHOTO_KEY,
        coalesce("target", "shelf_id").alias("shelf_id"),
        _after(coalesce("move", identity_transform()), col("frame")).alias("frame"),
    )


def compute_shelf_frames(overlaps: DataFrame) -> DataFrame:
    """Return each overlapping photo's ``shelf_id`` and the ``frame`` that maps it onto that shelf.

    Shelves are the connected components of the overlap graph. Each iteration merges every shelf
    into the overlapping shelf with the lowest id and then applies pointer jumping, so a chain of
    photos converges in a logarithmic number of iterations.
    """
    backward_edges = overlaps.select("visit_id", "later", "earlier", "transform")
    forward_edges = overlaps.select(
        "visit_id", "earlier", "later", invert_transform(col("transform"))
    )
    edges = backward_edges.union(forward_edges).toDF(
        *VISIT_PHOTO_KEY, "neighbour", "transform"
    )
    frames = edges.select(*VISIT_PHOTO_KEY).distinct()
    frames = frames.withColumns(
        {"shelf_id": col("recognition_id"), "frame": identity_transform()}
    )
    shelf_to_target = _after(
        col("target_frame"), _after(col("transform"), invert_transform(col("frame")))
    )
    while True:
        targets = frames.toDF("visit_id", "neighbour", "target", "target_frame")
        cross_edges = lookup(
            lookup(edges, frames, VISIT_PHOTO_KEY), targets, ["visit_id", "neighbour"]
        )
        cross_edges = cross_edges.filter(col("target") < col("shelf_id"))
        if cross_edges.isEmpty():
            return frames
        merges = cross_edges.select(
            "visit_id", "shelf_id", "target", shelf_to_target.alias("move")
        )
        merges = first_per_key(merges, ["visit_id", "shelf_id"], ["target", "move"])
        frames = materialize(_rebase_frames(frames, merges))
        frames = materialize(
            _rebase_frames(
                frames, frames.toDF("visit_id", "shelf_id", "target", "move")
            )
        )
