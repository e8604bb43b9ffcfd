"""Streaming feeds for images, recognitions and detections."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, floor, lit, sequence

from shelfline.functions.clock import to_seconds, seconds_between
from shelfline.marts.graph import Marts
from shelfline.marts.images import get_active_images
from shelfline.marts.recognitions import (
    PHOTO_KEY,
    RECOGNITIONS_SCHEMA,
    clean_recognitions,
    parse_boxes,
)
from shelfline.operators.joins import semi_join, union_by_name, filter_not_null
from shelfline.operators.kernels import first_per_batch
from shelfline.sources.scratch import materialize
from shelfline.sources.updatable import UpdatableTable, partition_by_id_block
from shelfline.streaming.feeds import (
    Feed,
    create_append_feed,
    create_group_recompute_feed,
    create_update_feed,
)

MATCH_WINDOW_S = 3600

MATCHES_SCHEMA = "img_id bigint, event_id bigint, recognition_id bigint, latency_s double, match_group bigint"


def unique_image_feed(marts: Marts) -> Feed:
    """Deduplicate images by URL, keeping one state entry per URL.

    Streaming deduplication has no partial aggregation, so duplicates are first dropped map-side.
    Even for a hot key, at most one row per URL is shuffled from each Arrow batch.
    """
    columns = ["original_url", "img_id", "visit_id", "event_id", "received_at"]
    images = get_active_images(marts.stream("app_images")).select(*columns)
    pre_deduped = images.mapInArrow(
        partial(first_per_batch, key="original_url"), images.schema
    )
    unique_images = pre_deduped.dropDuplicates(["original_url"])
    return create_append_feed(unique_images, marts.warehouse, "live_unique_images")


def _hour_bucket() -> Column:
    return floor(to_seconds(col("received_at")) / MATCH_WINDOW_S)


def _filter_history_within_hours(
    history: DataFrame, batch: DataFrame, hours: int
) -> DataFrame:
    """Return history rows within ``hours`` hourly buckets of a batch row in the same group."""
    bucket = explode(sequence(_hour_bucket() - hours, _hour_bucket() + hours)).alias(
        "hour"
    )
    keys = batch.select("match_group", bucket).distinct()
    return semi_join(
        history.withColumn("hour", _hour_bucket()), keys, keys.columns
    ).drop("hour")


def match_uploads(uploads: DataFrame) -> DataFrame:
    """Left join each image to all recognitions of the same event received within an hour of it.

    The join key includes the hour bucket to avoid a full Cartesian product within a skewed event.
    """
    hour = _hour_bucket()
    images = uploads.filter("is_image").select(
        col("row_id").alias("img_id"),
        "event_id",
        "received_at",
        "match_group",
        hour.alias("hour"),
    )
    recognitions = uploads.filter(~col("is_image")).select(
        col("row_id").alias("recognition_id"),
        col("event_id").alias("run_event_id"),
        col("received_at").alias("run_received_at"),
        explode(sequence(hour - 1, hour + 1)).alias("near_hour"),
    )
    latency = seconds_between(col("received_at"), col("run_received_at"))
    join_conditions = [
        col("event_id") == col("run_event_id"),
        col("hour") == col("near_hour"),
        F.abs(latency) <= MATCH_WINDOW_S,
    ]
    return images.join(recognitions, join_conditions, "left").select(
        "img_id",
        "event_id",
        "recognition_id",
        latency.alias("latency_s"),
        "match_group",
    )


def upload_match_feed(marts: Marts) -> Feed:
    """Match images to recognitions.

    Unmatched images are written immediately, and their rows are replaced when a match arrives.
    """
    images = get_active_images(marts.stream("app_images")).select(
        lit(True).alias("is_image"),
        col("img_id").alias("row_id"),
        "event_id",
        "received_at",
    )
    recognitions = filter_not_null(marts.stream("rec_recognitions"), "event_id").select(
        lit(False).alias("is_image"),
        col("recognition_id").alias("row_id"),
        "event_id",
        "received_at",
    )
    # Images with a null event_id are independent, so group them by row ID to avoid null-key skew.
    uploads = union_by_name([images, recognitions]).withColumn(
        "match_group", coalesce("event_id", "row_id")
    )
    partitioning = partition_by_id_block("match_group", marts.settings)
    table = UpdatableTable(
        marts.warehouse, "live_upload_matches", MATCHES_SCHEMA, partitioning
    )
    history = table.sibling("history", uploads.schema)

    def apply_batch(batch: DataFrame) -> None:
        history.recover()
        history.add_missing(batch, ["is_image", "row_id"])
        candidates = history.near(batch)
        images = materialize(
            _filter_history_within_hours(
                candidates.filter("is_image"), batch, 1
            ).distinct()
        )
        recognitions = _filter_history_within_hours(
            candidates.filter(~col("is_image")), images, 1
        )
        table.replace(
            images.select("match_group", col("row_id").alias("img_id")),
            match_uploads(union_by_name([images, recognitions])),
        )

    return create_update_feed(uploads, table, apply_batch)


def shelf_row_feed(marts: Marts) -> Feed:
    """Recompute shelf positions per photo, since one late detection can shift all the others.

    Bounding boxes are parsed once on ingestion and stored as numbers in the history table.
    """

    def recompute_positions(photo_keys: DataFrame, boxes: DataFrame) -> DataFrame:
        recognitions = marts.snapshot().of_photos(photo_keys).raw["rec_recognitions"]
        return clean_recognitions(boxes, recognitions, marts.settings)

    partitioning = partition_by_id_block("recognition_id", marts.settings)
    table = UpdatableTable(
        marts.warehouse, "live_recognitions", RECOGNITIONS_SCHEMA, partitioning
    )
    detections = parse_boxes(marts.stream("rec_inferences"))
    invalidated_keys = marts.stream("rec_recognitions").select(*PHOTO_KEY)
    return create_group_recompute_feed(
        detections, table, invalidated_keys, ["inference_id"], recompute_positions
    )
