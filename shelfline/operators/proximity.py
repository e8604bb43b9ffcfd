"""Single-linkage clustering of geographic points with a distance threshold.

Points are binned into 3D grid cells small enough that all points in a cell are within the radius
of each other, so only links between neighbouring cells need checking. Two cells are compared by
their extreme points and bounding boxes, and are subdivided and compared again only if that is
inconclusive. Dense areas therefore need a few summaries instead of all pairwise distances.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    greatest,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    struct,
)

from shelfline.functions.geo import distance_m, to_ecef
from shelfline.operators.components import connected_components
from shelfline.operators.joins import anti_join, lookup, union_by_name
from shelfline.sources.scratch import materialize

_AXES = ("x", "y", "z")
# Slightly more than the square root of 3, so that a cell's diagonal is shorter than the radius
# and a linked cell is at most two cells away along each axis.
_CELLS_PER_RADIUS = 1.75
_MAX_CELL_OFFSET = 2
_CELLS_PER_BLOCK = 8
_SUBCELLS_PER_SIDE = 4
_TOLERANCE_M = 1e-6


def _grid_cell(side_m: float) -> Column:
    return struct(*(floor(col(axis) / side_m).alias(axis) for axis in _AXES))


def _summarize_cell() -> Column:
    """Aggregate a cell into its bounds, its extreme points and whether those are all its points."""
    extreme_points = array_distinct(
        array(
            *(
                agg_func("place", axis)
                for axis in _AXES
                for agg_func in (min_by, max_by)
            )
        )
    )
    low = struct(*(F.min(axis).alias(axis) for axis in _AXES))
    high = struct(*(F.max(axis).alias(axis) for axis in _AXES))
    is_complete = (size(extreme_points) == count("*")) | (low == high)
    return struct(
        low.alias("low"),
        high.alias("high"),
        extreme_points.alias("rim"),
        is_complete.alias("complete"),
    )


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.select(*(col(name).alias(f"{name}_{suffix}") for name in df.columns))


def _find_neighbour_cells(cells: DataFrame) -> DataFrame:
    """Pair each cell with same-label cells in blocks at most ``_MAX_CELL_OFFSET`` cells away."""
    a = _suffix_columns(cells, "a")
    b = _suffix_columns(cells, "b")
    conditions = [col("label_a") == col("label_b"), col("cube_id_a") < col("cube_id_b")]
    for axis in _AXES:
        min_block, max_block = (
            floor((col("part_a")[axis] + offset) / _CELLS_PER_BLOCK)
            for offset in (-_MAX_CELL_OFFSET, _MAX_CELL_OFFSET)
        )
        a = a.withColumn(axis, explode(sequence(min_block, max_block)))
        conditions.append(col(axis) == floor(col("part_b")[axis] / _CELLS_PER_BLOCK))
    return a.join(b, conditions)


def _filter_candidate_pairs(pairs: DataFrame, radius_m: float) -> DataFrame:
    """Keep the cell pairs that are ``linked`` or cannot be ruled out yet."""
    a, b = col("outline_a"), col("outline_b")
    gaps = [
        greatest(
            a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis], lit(0.0)
        )
        for axis in _AXES
    ]
    is_linked = exists(
        a["rim"], lambda p: exists(b["rim"], lambda q: distance_m(p, q) <= radius_m)
    )
    nearby_pairs = pairs.filter(
        sum(gap**2 for gap in gaps) <= (radius_m + _TOLERANCE_M) ** 2
    )
    candidates = nearby_pairs.withColumn("linked", is_linked).filter(
        ~(a["complete"] & b["complete"]) | col("linked")
    )
    return materialize(
        candidates.select("cube_id_a", "cube_id_b", "part_a", "part_b", "linked")
    )


def _subdivide(pairs: DataFrame, members: DataFrame, side_m: float) -> DataFrame:
    """Expand each pair of cells with side length ``side_m`` into pairs of their subcells."""
    ids = pairs.select(
        explode(array("cube_id_a", "cube_id_b")).alias("cube_id")
    ).distinct()
    subcell = _grid_cell(side_m / _SUBCELLS_PER_SIDE).alias("part")
    subcells = (
        lookup(members, ids, "cube_id", "inner")
        .groupBy("cube_id", _grid_cell(side_m).alias("parent"), subcell)
        .agg(_summarize_cell().alias("outline"))
    )
    for suffix in "ab":
        pairs = pairs.withColumnRenamed(f"part_{suffix}", f"parent_{suffix}")
        pairs = pairs.join(
            _suffix_columns(subcells, suffix), [f"cube_id_{suffix}", f"parent_{suffix}"]
        )
    return pairs


def cluster_by_proximity(locations: DataFrame, radius_m: float) -> DataFrame:
    """Cluster rows of ``id``, ``label`` and ``place``, returning ``id`` and ``cluster_id``.

    Two points are linked if their labels are equal and they are at most ``radius_m`` apart.
    ``cluster_id`` is the lowest id in the cluster.
    """
    side_m = radius_m / _CELLS_PER_RADIUS
    points = locations.withColumns(to_ecef(col("place"))).withColumn(
        "part", _grid_cell(side_m)
    )
    cells = materialize(
        points.groupBy("label", "part").agg(
            F.min("id").alias("cube_id"), _summarize_cell().alias("outline")
        )
    )
    members = lookup(points, cells.drop("outline"), ["label", "part"], "inner")

    pairs = _filter_candidate_pairs(_find_neighbour_cells(cells), radius_m)
    edges = [pairs.filter("linked")]
    id_cols = ["cube_id_a", "cube_id_b"]
    while not (unresolved := anti_join(pairs, edges[-1], id_cols)).isEmpty():
        pairs = _filter_candidate_pairs(
            _subdivide(unresolved, members, side_m), radius_m
        )
        edges.append(pairs.filter("linked"))
        side_m /= _SUBCELLS_PER_SIDE

    components = connected_components(union_by_name(edges), *id_cols).withColumnRenamed(
        "node", "cube_id"
    )
    clustered = lookup(members, components, "cube_id")
    return clustered.select("id", coalesce("component", "cube_id").alias("cluster_id"))
