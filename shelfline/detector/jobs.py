"""Jobs that report on the output of the recognition service."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.detector import confidence, confusion, repair, screening, suppression
from shelfline.functions.boxes import BOX_FIELDS, with_box
from shelfline.marts.graph import Source, open_marts


def detection_boxes(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each detection's JSON box into typed corners, sizes and centres, without repairs.

    Missing or quoted numbers become null, and all fields are null if the text is not a JSON
    object. No rows are dropped.
    """
    boxes_df = with_box(open_marts(spark, source).detections)
    return boxes_df.select(
        "inference_id", "recognition_id", *BOX_FIELDS, "x_center", "y_center"
    )


def detection_quarantine(spark: SparkSession, source: Source) -> DataFrame:
    """Quarantine detections with an invalid box, score or photo, and record the reason.

    Overwrites ``detections_accepted`` and ``detections_quarantined``, which together hold every
    detection, and returns the latter. The ``reason`` is the first match among ``no_box``,
    ``incomplete``, ``no_area``, ``size_mismatch``, ``bad_score`` and ``no_photo``.
    """
    marts = open_marts(spark, source)
    return screening.quarantine_detections(
        marts.warehouse, marts.detections, marts.raw["rec_recognitions"]
    )


def repaired_detection_boxes(spark: SparkSession, source: Source) -> DataFrame:
    """Recover corners from invalid boxes where possible, so their facings are not lost.

    Returns one row per detection that fails box validation, with its ``fault``. The corners are
    null unless the box could be ``repaired`` into a valid rectangle.
    """
    return repair.repair_boxes(open_marts(spark, source).detections)


def unmapped_detected_objects(spark: SparkSession, source: Source) -> DataFrame:
    """List detected objects with no product mapping, so the catalog can be fixed.

    Returns one row per object with detection and photo counts. The ``reason`` identifies the
    missing mapping: ``not_in_library``, ``no_product`` or ``no_active_question``.
    """
    marts = open_marts(spark, source)
    catalog_df = marts.raw["catalog_entries"]
    return screening.find_unmapped_objects(marts.detections, catalog_df, marts.products)


def recognition_weekly_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Count labelled, approved and rejected images per visit week and scene category.

    Every image in the image mart is counted once, under a null week or category if necessary. The
    approval rate excludes images pending review.
    """
    marts = open_marts(spark, source)
    return screening.count_weekly_outcomes(marts.images, marts.visits)


def detection_review_queue(spark: SparkSession, source: Source) -> DataFrame:
    """List each object's twenty least confident detections from photos pending review.

    ``queue_rank`` orders by ascending score, with ties broken by the lower id. Each row includes
    the URL of the labelled image.
    """
    marts = open_marts(spark, source)
    return confidence.select_least_confident(
        marts.detections, marts.raw["rec_recognitions"]
    )


def detection_score_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each score's percentile within its object, for comparison across objects.

    ``score_percentile`` is the exact fraction of the object's detections with an equal or lower
    score. Detections without an object or a score between 0 and 1 are excluded.
    """
    return confidence.compute_score_percentiles(open_marts(spark, source).detections)


def detection_score_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each object's weekly confidence with the previous four weeks.

    Weeks are based on the recognition's UTC arrival date. ``score_ratio`` is the week's mean score
    divided by the mean of all the object's detections in the previous four calendar weeks. A drop
    can indicate new packaging.
    """
    marts = open_marts(spark, source)
    return confidence.compute_score_drift(
        marts.detections, marts.raw["rec_recognitions"]
    )


def approx_object_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median box height and confidence score quantiles for each object.

    Each estimate is an observed value with a relative rank error below 1 in 10,000. ``heights``
    and ``scores`` are the exact counts of input values.
    """
    return confidence.estimate_object_quantiles(open_marts(spark, source).detections)


def detection_overlap_suppression(spark: SparkSession, source: Source) -> DataFrame:
    """Flag duplicate detections of the same facing using non-maximum suppression.

    A photo's boxes are processed in descending score order, regardless of label. A box is ``kept``
    unless its intersection over union with a previously kept box exceeds 0.5; ``suppressed_by`` is
    the highest-ranked such box. Detections without a photo, valid score or valid box are excluded.
    """
    return suppression.suppress_overlaps(open_marts(spark, source).detections)


def detector_label_confusion(spark: SparkSession, source: Source) -> DataFrame:
    """List pairs of objects that the detector reports for the same facing, to guide retraining.

    Counts the boxes that overlap suppression removes in favour of a box with a different label.
    ``mean_margin`` is the mean kept score minus the mean suppressed score; a small margin means
    the detector cannot reliably distinguish the two objects.
    """
    return confusion.count_label_confusions(open_marts(spark, source).detections)
