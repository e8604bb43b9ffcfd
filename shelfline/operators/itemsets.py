"""Level-wise frequent itemset mining up to a maximum itemset size.

Spark's FP-growth has no size limit and grows exponentially when many baskets share a large itemset.
Here each basket keeps, for each frequent prefix it contains, only the items that could extend that
prefix. Identical baskets are collapsed into one weighted row, and all counts are pre-aggregated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    concat,
    count,
    explode,
    posexplode,
    size,
    sort_array,
)

from shelfline.operators.hot_keys import compute_partition_count
from shelfline.operators.joins import semi_join, lookup, union_by_name
from shelfline.sources.scratch import materialize

# Each basket expands into many itemsets, so keep baskets per task low regardless of byte size.
_BASKETS_PER_TASK = 2000


def _extend_prefixes(prefixes: DataFrame) -> DataFrame:
    """Extend the ``stem`` prefix with each item of ``tail``; later items form the new tail."""
    exploded = prefixes.select("*", posexplode("tail").alias("at", "item"))
    return exploded.filter(col("at") + 1 < size("tail")).select(
        concat("stem", array("item")).alias("stem"),
        F.slice("tail", col("at") + 2, size("tail")).alias("tail"),
        "weight",
    )


def frequent_sets(
    basket_items: DataFrame, frequent_items: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return frequent itemsets of two or more items as sorted ``items`` and a ``baskets`` count.

    ``basket_items`` holds distinct pairs of ``basket`` and ``item``. Baskets are filtered to
    ``frequent_items`` before being collected into arrays, which bounds their length.
    """
    baskets = (
        semi_join(basket_items, frequent_items, "item")
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("tail"))
    )
    prefixes = baskets.groupBy("tail").agg(count("*").alias("weight"))
    prefixes = materialize(prefixes.withColumn("stem", F.slice("tail", 1, 0)))
    prefixes = prefixes.repartition(
        compute_partition_count(
            prefixes.sparkSession, prefixes.count(), _BASKETS_PER_TASK
        )
    )
    levels = []
    for _ in range(2, max_size + 1):
        prefixes = _extend_prefixes(prefixes)
        support_counts = (
            prefixes.select("stem", explode("tail").alias("item"), "weight")
            .groupBy("stem", "item")
            .agg(F.sum("weight").alias("baskets"))
        )
        frequent = materialize(support_counts.filter(col("baskets") >= min_baskets))
        levels.append(
            frequent.select(concat("stem", array("item")).alias("items"), "baskets")
        )
        extensions = frequent.groupBy("stem").agg(collect_list("item").alias("viable"))
        prefixes = lookup(
            prefixes, extensions.filter(size("viable") > 1), "stem", "inner"
        ).select(
            "stem",
            sort_array(array_intersect("tail", "viable")).alias("tail"),
            "weight",
        )
    return union_by_name(levels)
