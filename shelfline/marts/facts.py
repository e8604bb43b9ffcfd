"""Join detections to the visits in which they were photographed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, to_date

from shelfline.marts.catalog import OBJECT_ID
from shelfline.marts.recognitions import PHOTO_KEY
from shelfline.marts.sales_force import with_cedi
from shelfline.operators.hot_keys import join_copartitioned
from shelfline.operators.joins import lookup
from shelfline.operators.picks import lowest_id_per_key

UPLOAD_COLUMNS = ("visit_id", "event_id", "img_id", "scene_category", "subscene_type")


def get_visit_photos(
    images: DataFrame, visits: DataFrame, recognitions: DataFrame
) -> DataFrame:
    """Return one row per visit and photo.

    To avoid double-counting facings, only each event's first recognition is kept, and images are
    deduplicated to the lowest image id per visit and event.
    """
    uploads = images.select(*UPLOAD_COLUMNS)
    first_recognitions = recognitions.groupBy("event_id").agg(
        F.min("recognition_id").alias("recognition_id")
    )
    first_uploads = lowest_id_per_key(uploads, ["visit_id", "event_id"], "img_id")
    photos = lookup(first_uploads, first_recognitions, "event_id", "inner")
    return lookup(photos, visits, "visit_id", "inner").select(
        "visit_id",
        "recognition_id",
        "img_id",
        "scene_category",
        "subscene_type",
        "store_id",
        "user_id",
        "created_at_ts",
        to_date("created_at_ts").alias("visit_date"),
    )


def sightings(detections: DataFrame, photos: DataFrame) -> DataFrame:
    """Aggregate the shelf facts to a ``facings`` count per visit, photo and object.

    This grain is enough for most reports. Bounding boxes are not read, and because a photo's
    detections are stored together, they are pre-aggregated before the shuffle.
    """
    facing_counts = detections.groupBy(*PHOTO_KEY, OBJECT_ID).agg(
        count("*").alias("facings")
    )
    return facing_counts.join(photos, PHOTO_KEY)


def count_photo_detections(detections: DataFrame, photos: DataFrame) -> DataFrame:
    """Add a ``detections`` count to each photo, dropping photos with no detections."""
    detection_counts = detections.groupBy(*PHOTO_KEY).agg(
        count("*").alias("detections")
    )
    return lookup(photos, detection_counts, PHOTO_KEY, "inner")


def build_detection_facts(
    positioned_detections: DataFrame,
    photos: DataFrame,
    stores: DataFrame,
    objects: DataFrame,
) -> DataFrame:
    """Enrich each shelf-positioned detection with its image, visit, store and object name."""
    facts = join_copartitioned(
        positioned_detections,
        with_cedi(photos.drop("subscene_type"), stores),
        PHOTO_KEY,
    )
    return lookup(facts, objects, OBJECT_ID).select(
        "visit_id",
        "inference_id",
        "img_id",
        "store_id",
        "user_id",
        "visit_date",
        "cedi",
        "scene_category",
        "recognition_id",
        "library_object_id",
        "object_name",
        "score",
        "shelf_row",
        "shelf_position",
    )
