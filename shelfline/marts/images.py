"""Visit images and their outcomes from the recognition service."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfline.functions.text import comma_separated_part
from shelfline.operators.joins import semi_join, lookup
from shelfline.operators.picks import lowest_id_per_key

IMAGES_SCHEMA = (
    "img_id bigint, visit_id bigint, original_url string, subscene_type string, scene_level string,"
    " scene_category string, event_id bigint, labeled_url string, is_approved boolean"
)


def get_active_images(images: DataFrame) -> DataFrame:
    """Return non-deleted images. The app's ``recognition_id`` is actually the upload event id."""
    return images.filter("is_active").withColumnRenamed("recognition_id", "event_id")


def unique_images(images: DataFrame, visits: DataFrame) -> DataFrame:
    """Deduplicate active images of clean visits by URL, keeping the lowest id for determinism."""
    candidates = semi_join(get_active_images(images), visits, "visit_id")
    return lowest_id_per_key(candidates, ["original_url"], "img_id").select(
        "img_id",
        "visit_id",
        "original_url",
        "subscene_type",
        comma_separated_part(col("schema"), 0).alias("scene_level"),
        comma_separated_part(col("schema"), 1).alias("scene_category"),
        "event_id",
    )


def with_recognition_outcome(images: DataFrame, recognitions: DataFrame) -> DataFrame:
    """Add the labelled image URL and approval status from each upload event's first recognition."""
    outcomes = recognitions.select(
        "event_id",
        "recognition_id",
        col("labeled_image_path").alias("labeled_url"),
        "is_approved",
    )
    first_outcomes = lowest_id_per_key(outcomes, ["event_id"], "recognition_id").drop(
        "recognition_id"
    )
    return lookup(images, first_outcomes, "event_id")
