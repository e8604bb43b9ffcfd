"""Infer planograms per business type and scene, and score photos for compliance.

No reference planograms exist, so they are inferred from the photos. Each photo is reduced to three
kinds of feature: the objects shown, their shelf levels and their left neighbours. A planogram is
the photo count per feature within one format, where a format is a combination of business type
and scene category.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    map_from_arrays,
    nullif,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfline.functions.boxes import side_length
from shelfline.functions.text import normalise_label
from shelfline.marts.catalog import OBJECT_ID
from shelfline.marts.recognitions import PHOTO_KEY
from shelfline.operators.hot_keys import join_skewed, join_copartitioned
from shelfline.operators.joins import lookup, union_by_name, filter_not_null
from shelfline.operators.scans import Scan
from shelfline.settings import Settings
from shelfline.shelves.rows import (
    apply_to_placed_detections,
    with_left_neighbour,
    with_shelf_level,
)
from shelfline.sources.scratch import materialize

FORMAT_KEY = ["business_type", "scene_category"]
ASPECTS = ("assortment", "level", "order")
# Shelves count as full at or above this fraction of the average fill ratio.
FILL_THRESHOLD = 0.9
_FEATURE_KEY = ["aspect", OBJECT_ID, "choice"]


def _extract_features(facings: DataFrame, scan: Scan) -> DataFrame:
    """Return each photo's distinct features, with the value per aspect and object in ``choice``.

    Every row includes ``filled``, the occupied fraction of the photo's shelf length.
    """
    enriched = with_shelf_level(with_left_neighbour(facings, scan), scan)
    totals = {"taken": F.sum(F.abs(side_length("x"))), "levels": F.max("shelf_level")}
    enriched = scan.totals(
        enriched, PHOTO_KEY, x_from=F.min("x_min"), x_to=F.max("x_max"), **totals
    )
    fill_ratio = expr("least(try_divide(taken, levels * abs(x_to - x_from)), 1)").alias(
        "filled"
    )
    feature_values = array(OBJECT_ID, "shelf_level", nullif("left_object", OBJECT_ID))
    # Unlike ``unpivot``, ``explode`` preserves the partitioning by photo.
    by_aspect = explode(map_from_arrays(lit(list(ASPECTS)), feature_values))
    features = filter_not_null(enriched, OBJECT_ID).select(
        *PHOTO_KEY, fill_ratio, OBJECT_ID, by_aspect.alias("aspect", "choice")
    )
    return filter_not_null(features, "choice").distinct()


def extract_photo_features(
    detections: DataFrame, photos: DataFrame, stores: DataFrame, settings: Settings
) -> DataFrame:
    """Return the features and format per visit and photo; unknown format columns are null."""
    formats = lookup(
        photos, stores.select("store_id", "business_type"), "store_id"
    ).select(
        "visit_id",
        *PHOTO_KEY,
        "store_id",
        *(normalise_label(col(name)).alias(name) for name in FORMAT_KEY),
    )
    return join_copartitioned(
        apply_to_placed_detections(detections, settings, _extract_features),
        formats,
        PHOTO_KEY,
    )


def _count_features(features: DataFrame) -> DataFrame:
    return features.groupBy(*FORMAT_KEY, *_FEATURE_KEY).agg(count("*").alias("photos"))


def _when_aspect(aspect: str, value: Column) -> Column:
    return when(col("aspect") == aspect, value)


def infer_planograms(features: DataFrame) -> DataFrame:
    """Return the photo count and most common level and left neighbour per format and object."""
    rank_key = struct("photos", (-col("choice")).alias("lowest_first"), "choice")
    objects = (
        _count_features(features)
        .groupBy(*FORMAT_KEY, OBJECT_ID)
        .agg(
            *(F.max(_when_aspect(aspect, rank_key)).alias(aspect) for aspect in ASPECTS)
        )
    )
    photo_count = col("assortment.photos")
    return objects.select(
        *FORMAT_KEY,
        OBJECT_ID,
        photo_count.alias("photos"),
        col("level.choice").cast("int").alias("usual_level"),
        (col("level.photos") / photo_count).alias("level_share"),
        col("order.choice").alias("usual_left_object"),
        (col("order.photos") / photo_count).alias("left_object_share"),
    )


def _compute_stock_baseline(
    features: DataFrame, feature_counts: DataFrame
) -> DataFrame:
    """Compute each format's average fill ratio and weighted object count per photo.

    Each object is weighted by the number of other photos that show it.
    """
    photos = features.select(*FORMAT_KEY, "visit_id", *PHOTO_KEY, "filled").distinct()
    weighted_count = _when_aspect("assortment", col("photos") * (col("photos") - 1.0))
    by_format = union_by_name([photos, feature_counts]).groupBy(*FORMAT_KEY)
    avg_stock = F.sum(weighted_count) / count("filled")
    return by_format.agg(
        avg_stock.alias("usual_stock"), avg("filled").alias("usual_fill")
    )


def score_compliance(features: DataFrame) -> DataFrame:
    """Score each photo of a visit from 0 to 1 on completeness and on each aspect.

    A feature's score is the number of other photos that share it, divided by the average for
    comparable features and capped at 1. The count is leave-one-out, so a feature unique to one
    photo scores 0. ``completeness`` is the geometric mean of two ratios to the baseline: the
    objects present, each weighted by the other photos that show it, and the filled shelf length.
    ``departure`` is 1 minus completeness times the mean score. When no two photos agree there is
    no baseline, and the scores are null.
    """
    features = materialize(features)
    feature_counts = materialize(_count_features(features))
    # Compare levels and neighbours within each object, and assortment across all objects.
    comparison_key = when(col("aspect") != "assortment", col(OBJECT_ID))
    comparison_window = Window.partitionBy(*FORMAT_KEY, "aspect", comparison_key)
    other_photo_count = col("photos") - 1.0
    baseline = F.sum(col("photos") * other_photo_count).over(comparison_window) / F.sum(
        "photos"
    ).over(comparison_window)
    feature_scores = lookup(
        feature_counts,
        _compute_stock_baseline(features, feature_counts),
        FORMAT_KEY,
        nulls_match=True,
    ).select(
        *FORMAT_KEY,
        *_FEATURE_KEY,
        "photos",
        try_divide(least(other_photo_count, baseline), baseline).alias("score"),
        _when_aspect("assortment", try_divide(other_photo_count, "usual_stock")).alias(
            "stock"
        ),
        "usual_fill",
    )
    stock_score = F.sum("stock")
    fill_score = F.max(try_divide("filled", "usual_fill")) / FILL_THRESHOLD
    completeness = sqrt(
        when(stock_score > 1, 1.0).otherwise(stock_score) * least(fill_score, lit(1.0))
    )
    photo_scores = (
        join_skewed(
            features,
            materialize(feature_scores),
            [*FORMAT_KEY, *_FEATURE_KEY],
            "photos",
        )
        .groupBy("visit_id", *PHOTO_KEY, "store_id", *FORMAT_KEY)
        .agg(
            count_if(col("aspect") == "assortment").alias("objects"),
            completeness.alias("completeness"),
            *(
                avg(_when_aspect(aspect, col("score"))).alias(f"{aspect}_score")
                for aspect in ASPECTS
            ),
        )
    )
    aspect_scores = [col(f"{aspect}_score") for aspect in ASPECTS]
    mean_score = try_divide(
        sum(zeroifnull(score) for score in aspect_scores),
        sum(score.isNotNull().cast("int") for score in aspect_scores),
    )
    return photo_scores.withColumn("departure", 1 - col("completeness") * mean_score)
