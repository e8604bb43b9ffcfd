"""Store clustering by assortment, and cluster-based object recommendations."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from shelfline.marts.catalog import OBJECT_ID
from shelfline.operators.grids import cross_join_values
from shelfline.operators.joins import lookup
from shelfline.sources.scratch import materialize

SEED = 7


def _cluster_stores(
    stores: DataFrame, num_segments: int, *, by_direction: bool, passes: int
) -> DataFrame:
    """Add a k-means ``segment`` to each store, encoding its ``objects`` as a binary vector."""
    if num_segments < 2 or stores.isEmpty():
        return stores.withColumn("segment", lit(0))
    tokenized = stores.withColumn("labels", col("objects").cast("array<string>"))
    vocab_size = stores.select(explode("objects")).distinct().count()
    vectorizer = CountVectorizer(
        inputCol="labels", outputCol="shown", vocabSize=vocab_size
    )
    vectors = vectorizer.fit(tokenized).transform(tokenized)
    vectors = Normalizer(inputCol="shown", outputCol="direction").transform(vectors)
    kmeans = KMeans(
        featuresCol="direction" if by_direction else "shown",
        predictionCol="segment",
        k=num_segments,
        maxIter=passes,
        tol=1e-2,
        seed=SEED,
    )
    return materialize(
        kmeans.fit(vectors).transform(vectors).select(*stores.columns, "segment")
    )


def _sizes(stores: DataFrame) -> DataFrame:
    return stores.groupBy("segment").agg(count("*").alias("members"))


def _count_stores_by_segment_object(stores: DataFrame) -> DataFrame:
    segment_objects = stores.select("segment", explode("objects").alias(OBJECT_ID))
    return segment_objects.groupBy("segment", OBJECT_ID).agg(
        count("*").alias("showing")
    )


def segment_assortments(assortments: DataFrame, num_segments: int = 6) -> DataFrame:
    """Return each store's segment and its squared distance to the segment's centroid."""
    stores = _cluster_stores(
        materialize(assortments), num_segments, by_direction=False, passes=60
    )
    share = col("showing") / col("members")
    centroids = (
        _count_stores_by_segment_object(stores)
        .join(_sizes(stores), "segment")
        .groupBy("segment")
        .agg(
            map_from_entries(collect_list(struct(OBJECT_ID, share))).alias("mean"),
            F.sum(share**2).alias("from_origin"),
        )
    )
    # Start from the centroid's squared norm; each object present changes mean**2 to (1 - mean)**2.
    squared_distance = aggregate(
        "objects",
        col("from_origin"),
        lambda acc, object_id: acc + 1 - 2 * col("mean")[object_id],
    )
    return lookup(stores, materialize(centroids), "segment", "inner").select(
        "store_id",
        size("objects").cast("long").alias("objects"),
        "segment",
        greatest(squared_distance, lit(0.0)).alias("distance"),
    )


def recommend_objects(
    assortments: DataFrame, num_peer_groups: int, top_n: int = 5
) -> DataFrame:
    """For each store, recommend the ``top_n`` missing objects most common among its peers.

    ``affinity`` is the share of peers that carry the object, smoothed by counting the global
    average as one extra peer. This breaks ties and ranks objects that no actual peer carries.
    """
    assortments = materialize(assortments)
    store_count = assortments.count()
    stores = _cluster_stores(assortments, num_peer_groups, by_direction=True, passes=10)

    segment_object_counts = _count_stores_by_segment_object(stores)
    global_shares = segment_object_counts.groupBy(OBJECT_ID).agg(
        (F.sum("showing") / store_count).alias("everywhere")
    )
    affinity = (zeroifnull("showing") + col("everywhere")) / (col("members") + 1)
    ranking_entry = struct(
        (-affinity).alias("order"), OBJECT_ID, affinity.alias("affinity")
    )
    rankings = (
        cross_join_values(_sizes(stores), segment_object_counts, OBJECT_ID)
        .join(global_shares, OBJECT_ID)
        .join(segment_object_counts, ["segment", OBJECT_ID], "left")
        .groupBy("segment")
        .agg(sort_array(collect_list(ranking_entry)).alias("ranking"))
    )
    # Take enough candidates to leave top_n after excluding the objects the store already carries.
    candidates = F.slice("ranking", 1, size("objects") + top_n)
    missing_objects = F.filter(
        candidates, lambda entry: ~array_contains("objects", entry[OBJECT_ID])
    )
    recommendations = lookup(stores, materialize(rankings), "segment", "inner").select(
        "store_id",
        posexplode(F.slice(missing_objects, 1, top_n)).alias("index", "entry"),
    )
    rank = (col("index") + 1).alias("suggestion_rank")
    return recommendations.select(
        "store_id", rank, f"entry.{OBJECT_ID}", "entry.affinity"
    )
