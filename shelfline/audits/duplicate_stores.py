"""Detect duplicate records that refer to the same physical store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, trim

from shelfline.functions.geo import location
from shelfline.operators.joins import lookup
from shelfline.operators.proximity import cluster_by_proximity
from shelfline.sources.scratch import materialize

DUPLICATE_RADIUS_M = 50.0


def cluster_duplicate_stores(
    stores: DataFrame, radius_m: float = DUPLICATE_RADIUS_M
) -> DataFrame:
    """Transitively cluster nearby stores with the same name. Unmatched stores are singletons."""
    store_points = stores.select(
        col("store_id").alias("id"),
        trim("client_name").alias("label"),
        location(col("latitude"), col("longitude")).alias("place"),
    ).filter((col("label") != "") & col("place").isNotNull())
    clustered = cluster_by_proximity(store_points, radius_m).toDF(
        "store_id", "cluster_id"
    )
    duplicates = materialize(clustered.filter(col("store_id") != col("cluster_id")))
    cluster_sizes = duplicates.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    assignments = stores.join(duplicates, "store_id", "left").select(
        "store_id", coalesce("cluster_id", "store_id").alias("cluster_id")
    )
    return lookup(assignments, cluster_sizes, "cluster_id").fillna({"cluster_size": 1})
