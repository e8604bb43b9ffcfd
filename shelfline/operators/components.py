"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of the longest path, and no component or neighbourhood has to fit in a
single task. Between iterations each task contracts its local edges, so small components converge
early.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from shelfline.operators.joins import lookup
from shelfline.operators.kernels import contract_to_stars
from shelfline.sources.scratch import materialize


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = lookup(edges, _find_min_neighbours(edges, "low"), "low")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = lookup(edges, _find_min_neighbours(edges, "high"), "high", "inner")
    return joined.select(new_high.alias("high"), col("lowest").alias("low"))


def _contract(edges: DataFrame) -> DataFrame:
    """Contract edges within each partition. Sorting keeps the output deterministic on retry."""
    sorted_edges = edges.hint("rebalance", "low").sortWithinPartitions("low", "high")
    return materialize(
        sorted_edges.mapInArrow(contract_to_stars, "high long, low long").distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    ends = edges.select(posexplode(array("low", "high")).alias("points_down", "node"))
    nodes = ends.groupBy("node").agg(
        F.max("points_down").alias("down"), count("*").alias("ends")
    )
    return nodes.filter((col("down") == 1) & (col("ends") > 1)).isEmpty()


def connected_components(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Return each ``node`` and its ``component`` (minimum reachable id), ignoring self-loops."""
    edges = df.filter(col(src) != col(dst)).select(
        greatest(src, dst).cast("long").alias("high"),
        least(src, dst).cast("long").alias("low"),
    )
    edges = _contract(edges)
    while not _is_star_forest(edges):
        edges = _contract(_small_star(materialize(_large_star(edges))))
    members = edges.select(col("high").alias("node"), col("low").alias("component"))
    return members.union(edges.select("low").distinct().select("low", "low"))
