"""Detect images submitted as evidence for more than one visit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, xxhash64

from shelfline.marts.images import get_active_images
from shelfline.operators.components import connected_components
from shelfline.operators.joins import semi_join, lookup
from shelfline.sources.scratch import materialize


def find_reuse_candidates(images_df: DataFrame, visits_df: DataFrame) -> DataFrame:
    """Return images whose URL may appear in multiple visits, joined to their clean visit.

    Nearly every URL is used once. Prefiltering on a hash keeps the long strings out of the
    aggregation; a collision only adds false positives, which the exact comparison removes.
    """
    active_df = get_active_images(images_df).filter(col("original_url") != "")
    active_df = active_df.withColumn("url_hash", xxhash64("original_url"))
    url_hashes_df = active_df.groupBy("url_hash").agg(
        (F.min("visit_id") < F.max("visit_id")).alias("spread")
    )
    candidates_df = semi_join(active_df, url_hashes_df.filter("spread"), "url_hash")
    return lookup(candidates_df, visits_df, "visit_id", "inner")


def find_reused_urls(images_df: DataFrame, visits_df: DataFrame) -> DataFrame:
    grouped_by_url = find_reuse_candidates(images_df, visits_df).groupBy("original_url")
    return grouped_by_url.agg(
        count_distinct("img_id").alias("images"),
        count_distinct("visit_id").alias("visits"),
        count_distinct("store_id").alias("stores"),
        count_distinct("user_id").alias("agents"),
        F.min("created_at_ts").alias("first_visit_at"),
        F.max("created_at_ts").alias("last_visit_at"),
    ).filter(col("visits") > 1)


def _get_url_usages(images_df: DataFrame, visits_df: DataFrame) -> DataFrame:
    """Return each usage of a candidate URL with that URL's minimum visit id."""
    candidates_df = find_reuse_candidates(images_df, visits_df)
    usages_df = materialize(candidates_df.select("original_url", "visit_id", "user_id"))
    first_visits_df = usages_df.groupBy("original_url").agg(
        F.min("visit_id").alias("first_visit_id")
    )
    return lookup(usages_df, first_visits_df, "original_url", "inner")


def find_reuse_rings(images_df: DataFrame, visits_df: DataFrame) -> DataFrame:
    """Group visits that share URLs into connected components (rings).

    Linking each usage to the URL's first visit connects them without generating all pairs.
    """
    usages_df = _get_url_usages(images_df, visits_df)
    members_df = connected_components(usages_df, "visit_id", "first_visit_id").toDF(
        "visit_id", "ring_id"
    )
    ring_stats_df = (
        members_df.join(usages_df.select("visit_id", "user_id").distinct(), "visit_id")
        .groupBy("ring_id")
        .agg(
            count("*").alias("ring_visits"),
            count_distinct("user_id").alias("ring_agents"),
        )
    )
    return lookup(members_df, ring_stats_df, "ring_id", "inner")
