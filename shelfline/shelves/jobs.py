"""Shelf layout reports built from photo detections."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.marts.graph import Marts, Source, open_marts
from shelfline.operators.joins import semi_join
from shelfline.shelves import planogram, rows, stitching, tilt, tolerance


def photo_row_tolerance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each photo's median box height and the vertical tolerance that separates its rows.

    The height is the exact lower median of the reported box heights. The tolerance matches the
    recognition mart's: that height times the configured factor, or the tolerance floor.
    """
    marts = open_marts(spark, source)
    return tolerance.compute_photo_tolerances(marts.detections, marts.settings)


def row_tolerance_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Compare shelf row grouping across tolerance factors to help tune the factor.

    Returns one row per factor, computed over parseable boxes. A high ``single_rows`` count means
    the factor over-splits shelves. ``changed_photos`` counts photos whose row count differs from
    that at the configured factor.
    """
    marts = open_marts(spark, source)
    return tolerance.sweep_tolerance_factors(marts.detections, marts.settings)


def levelled_shelf_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return shelf rows and positions after correcting for photo tilt.

    Returns one row per detection in a photo. ``tilt_deg`` is positive when shelves slope down to
    the right. When it is 0, the row and position match the recognition mart.
    """
    marts = open_marts(spark, source)
    return tilt.place_with_tilt_correction(marts.detections, marts.settings)


def shelf_row_layouts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each shelf row's left-to-right object sequence, with '?' for unknown objects.

    Returns one row per photo and shelf row of parseable boxes, with its facing count, distinct
    object count and horizontal extent.
    """
    marts = open_marts(spark, source)
    return rows.build_row_layouts(marts.detections, marts.settings)


def approx_common_row_layouts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the layouts that occur on at least 0.1% of shelf rows.

    Only rows with two or more facings are included; ``total_rows`` is their count. Despite its
    name, ``estimated_rows`` is exact.
    """
    marts = open_marts(spark, source)
    return rows.find_common_layouts(marts.detections, marts.settings)


def shelf_product_blocks(spark: SparkSession, source: Source) -> DataFrame:
    """Find contiguous runs of an object on a shelf row, showing whether it is grouped or scattered.

    Returns one row per run, with its start position and length. ``object_blocks`` is the object's
    run count across the whole photo. An unknown object ends a run; a gap does not.
    """
    marts = open_marts(spark, source)
    return rows.find_product_blocks(marts.detections, marts.settings)


def shelf_empty_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find empty gaps between products and the number of facings that would fit in each.

    A gap must be at least as wide as the row's median box, and is reported with the detection to
    its right. Space at either end of a row is not counted.
    """
    marts = open_marts(spark, source)
    return rows.find_empty_gaps(marts.detections, marts.settings)


def shelf_neighbours(spark: SparkSession, source: Source) -> DataFrame:
    """Count how often each pair of different objects is adjacent, and in which order.

    ``object_a`` is the lower id, and ``a_left`` counts how often it is on the left. An unknown
    object in between breaks adjacency; a gap does not.
    """
    marts = open_marts(spark, source)
    return rows.count_neighbours(marts.detections, marts.settings)


def shelf_level_placement(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution of each object's facings across shelf levels.

    Returns one row per object and level, numbered from 1 at the top. Unparseable boxes do not
    occupy a level, and each object's shares sum to 1.
    """
    marts = open_marts(spark, source)
    return rows.compute_level_shares(marts.detections, marts.settings)


def _get_photo_features(marts: Marts) -> DataFrame:
    return planogram.extract_photo_features(
        marts.detections, marts.photos, marts.stores, marts.settings
    )


def inferred_planograms(spark: SparkSession, source: Source) -> DataFrame:
    """Return each object's most common level and left neighbour, per business type and scene.

    The two share columns give the fraction of the object's photos with that placement, which
    indicates how consistent it is.
    """
    return planogram.infer_planograms(_get_photo_features(open_marts(spark, source)))


def inferred_planogram_compliance(spark: SparkSession, source: Source) -> DataFrame:
    """Score each photo against the inferred planogram for its business type and scene.

    Returns one row per visit and photo, with scores from 0 to 1 for assortment, level, order and
    the ``completeness`` of the expected objects. ``departure`` is 1 minus completeness times the
    mean of the other three, or null when there is no baseline.
    """
    return planogram.score_compliance(_get_photo_features(open_marts(spark, source)))


def visit_photo_stitching(spark: SparkSession, source: Source) -> DataFrame:
    """Stitch each visit's overlapping photos into shelves and flag duplicate facings.

    Returns one row per visit and valid box, with its ``shelf_id`` and shelf coordinates. A facing
    that also appears in an earlier photo is not ``counted``, and ``duplicate_of`` references the
    earlier detection.
    """
    marts = open_marts(spark, source)
    return stitching.stitch_photos(marts.detections, marts.photos, marts.settings)


def display_photo_stitching(spark: SparkSession, source: Source) -> DataFrame:
    """Stitch photos of company-owned coolers and racks and flag duplicate facings.

    These displays are photographed in overlapping parts, in any order and often twice. The output
    has the same format as ``visit_photo_stitching``, with one ``shelf_id`` per display.
    """
    marts = open_marts(spark, source)
    photos = semi_join(marts.raw["rec_display_photos"], marts.visits, "visit_id")
    return stitching.stitch_photos(
        marts.raw["rec_display_inferences"], photos, marts.settings
    )
