"""Frequent itemsets of co-occurring objects, and stores with similar assortments."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    explode,
    product,
    size,
    sort_array,
)

from shelfline.marts.catalog import OBJECT_ID
from shelfline.operators.itemsets import frequent_sets
from shelfline.operators.joins import lookup, filter_not_null
from shelfline.operators.similar_sets import find_similar_pairs
from shelfline.sources.scratch import materialize


def collect_assortments(sightings: DataFrame) -> DataFrame:
    """Collect each store's sorted distinct ``objects``, bounded by the detector's label count."""
    by_store = filter_not_null(sightings, "store_id", OBJECT_ID).groupBy("store_id")
    return by_store.agg(sort_array(collect_set(OBJECT_ID)).alias("objects"))


def find_frequent_itemsets(
    detections: DataFrame,
    max_size: int = 4,
    min_photos: int = 10,
    support_divisor: int = 500,
) -> DataFrame:
    """Find object sets in at least ``min_photos`` photos with support >= ``1 / support_divisor``."""
    photo_objects = filter_not_null(detections, "recognition_id", OBJECT_ID).select(
        "recognition_id", OBJECT_ID
    )
    basket_items = materialize(photo_objects.distinct().toDF("basket", "item"))
    photo_count = basket_items.select("basket").distinct().count()
    min_count = max(min_photos, math.ceil(photo_count / support_divisor))
    frequent_items = materialize(
        basket_items.groupBy("item").count().filter(col("count") >= min_count)
    )

    itemsets = frequent_sets(basket_items, frequent_items, min_count, max_size)
    with_expected_support = (
        lookup(
            itemsets.withColumn("item", explode("items")),
            frequent_items,
            "item",
            "inner",
        )
        .groupBy("items", "baskets")
        .agg(product(col("count") / photo_count).alias("chance"))
    )
    support = col("baskets") / photo_count
    return with_expected_support.select(
        array_join(col("items").cast("array<string>"), ",").alias("object_ids"),
        size("items").alias("set_size"),
        col("baskets").alias("photos"),
        support.alias("support"),
        (support / col("chance")).alias("lift"),
    )


def find_similar_stores(
    sightings: DataFrame, threshold: float = 0.6, min_objects: int = 10
) -> DataFrame:
    assortments = collect_assortments(sightings).filter(size("objects") >= min_objects)
    pairs = find_similar_pairs(assortments.toDF("owner", "items"), threshold)
    return pairs.toDF("store_a", "store_b", "shared_objects", "similarity")
