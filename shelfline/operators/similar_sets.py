"""Set-similarity self-join using prefix filtering.

With items sorted by ascending frequency, two similar sets must share an item in their prefixes.
Identical sets are deduplicated before comparison. Skewed buckets are split into tiles and spread
across tasks. Each task bounds the overlaps with a matrix product and verifies the few remaining
candidates locally, so only verified pairs are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from shelfline.operators.joins import lookup
from shelfline.operators.kernels import make_candidate_pair_kernel
from shelfline.sources.scratch import materialize

SETS_PER_TILE = 10_000


def _encode_items_by_frequency(sets: DataFrame) -> DataFrame:
    """Encode each set as a sorted array of integer ids, with lower ids for rarer items."""
    set_items = sets.select("set_id", explode("items").alias("item"))
    item_counts = set_items.groupBy("item").count().orderBy("count", "item")
    item_ids = materialize(
        item_counts.select("item", monotonically_increasing_id().alias("number"))
    )
    encoded = lookup(set_items, item_ids, "item", "inner").groupBy("set_id")
    return materialize(encoded.agg(sort_array(collect_list("number")).alias("items")))


def _build_prefix_buckets(
    sets: DataFrame, threshold: float, sets_per_tile: int
) -> DataFrame:
    """Return one row per set and shared prefix item, with ``items`` sliced from that item on."""
    size = F.size("items")
    prefix = F.slice("items", 1, (size - ceil(threshold * size - 1e-9) + 1).cast("int"))
    bucketed = _encode_items_by_frequency(sets).select(
        "*", posexplode(prefix).alias("skipped", "bucket")
    )
    shared_buckets = materialize(
        bucketed.groupBy("bucket").count().filter(col("count") > 1)
    )
    num_tiles = ceil(col("count") / sets_per_tile)
    return lookup(bucketed, shared_buckets, "bucket", "inner").select(
        "set_id",
        "bucket",
        size.alias("size"),
        F.slice("items", col("skipped") + 1, size).alias("items"),
        pmod(xxhash64("set_id"), num_tiles).alias("tile"),
        sequence(lit(0), num_tiles - 1).alias("tiles"),
    )


def _find_similar_distinct_sets(
    sets: DataFrame, threshold: float, sets_per_tile: int
) -> DataFrame:
    """Return pairs of distinct sets with a Jaccard similarity of at least ``threshold``.

    A pair's overlap is exact in the bucket of its first common item and undercounted in later
    buckets, so the maximum is kept.
    """
    tiled = _build_prefix_buckets(sets, threshold, sets_per_tile).withColumn(
        "other", explode("tiles")
    )
    tile_columns = "tile", "other"
    tile_pairs = tiled.withColumns(
        {"low": least(*tile_columns), "high": greatest(*tile_columns)}
    )
    group_key = "bucket", "low", "high"
    # Set the partition count explicitly: AQE coalesces by size, but these groups are CPU-heavy.
    num_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_type = sets.schema["set_id"].dataType.simpleString()
    schema = ", ".join(
        f"set_{x} {id_type}, size_{x} int, items_{x} array<long>" for x in "ab"
    )
    grouped = (
        tile_pairs.drop("tiles", "other")
        .repartition(num_partitions, *group_key)
        .groupBy(*group_key)
    )
    candidates = grouped.applyInArrow(make_candidate_pair_kernel(threshold), schema)
    total_size = col("size_a") + col("size_b")
    overlap = F.size(array_intersect("items_a", "items_b"))
    similarity = overlap / (total_size - overlap)
    pair_key = least("set_a", "set_b").alias("set_a"), greatest("set_a", "set_b").alias(
        "set_b"
    )
    return (
        candidates.filter(similarity >= threshold)
        .groupBy(*pair_key)
        .agg(F.max(overlap).alias("shared"), F.max(similarity).alias("similarity"))
    )


def find_similar_pairs(
    owner_sets: DataFrame, threshold: float, sets_per_tile: int = SETS_PER_TILE
) -> DataFrame:
    """Return pairs of owners whose sets have a Jaccard ``similarity`` of at least ``threshold``.

    ``owner_sets`` must have one row per ``owner`` with sorted, distinct and non-empty ``items``.
    In the result, ``owner_a < owner_b`` and ``shared`` is the number of items in common.
    """
    owner_sets = materialize(owner_sets)
    sets = materialize(
        owner_sets.groupBy("items").agg(
            F.min("owner").alias("set_id"), count("*").alias("owners")
        )
    )
    self_pairs = sets.filter(col("owners") > 1).select(
        "set_id", "set_id", F.size("items"), lit(1.0)
    )
    pairs = _find_similar_distinct_sets(sets, threshold, sets_per_tile).union(
        self_pairs
    )
    owners = lookup(owner_sets, sets, "items", "inner")
    for side in "ab":
        side_owners = owners.select(
            col("set_id").alias(f"set_{side}"), col("owner").alias(side)
        )
        # Rebalance before the join: one pair of sets can fan out to many pairs of owners.
        pairs = lookup(pairs.hint("rebalance"), side_owners, f"set_{side}", "inner")
    return pairs.filter((col("set_a") != col("set_b")) | (col("a") < col("b"))).select(
        least("a", "b").alias("owner_a"),
        greatest("a", "b").alias("owner_b"),
        col("shared").cast("long").alias("shared"),
        "similarity",
    )
