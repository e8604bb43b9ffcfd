"""Data quality reports. Only schema validation raises on bad data; the others just report it."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.audits import (
    clean_tables,
    duplicate_stores,
    raw_tables,
    reused_photos,
    store_locations,
)
from shelfline.marts.graph import Source, open_marts


def raw_schema_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the raw schemas, then count nulls and blanks per column.

    Run this before a refresh. Missing columns or type mismatches raise an error that lists every
    affected table and column. A string is blank if it is empty or contains only ASCII spaces.
    """
    return raw_tables.profile_validated_tables(open_marts(spark, source).raw)


def raw_orphan_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and orphaned values per foreign key, which cause missing mart rows or attributes.

    ``orphan_rows`` counts rows whose key matches no parent row, active or inactive.
    ``orphan_keys`` counts the distinct keys of those rows.
    """
    return raw_tables.count_orphaned_keys(open_marts(spark, source).raw)


def repeated_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate raw keys that cause join fan-out or require deduplication in the marts.

    Returns one row per key, with counts of distinct values, duplicated values and excess rows, and
    the size of the largest group. Rows with a null in the key are excluded.
    """
    marts = open_marts(spark, source)
    return raw_tables.repeated_keys(marts.raw, marts.objects)


def late_arrival_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the arrival lag of visits and manual answers, to size the refresh lookback window.

    Returns one row per table and UTC arrival date, with duplicates counted once. A row is late if
    it arrived more than 24 hours after its creation time, and early if it arrived before its
    creation time.
    """
    raw = open_marts(spark, source).raw
    return raw_tables.summarise_arrival_lags(raw["app_visits"], raw["app_responses"])


def mart_row_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count the raw visits, images and automatic answers dropped by each rule or retained.

    Each raw row is attributed to the first rule that drops it, or to ``kept``, so each table's
    counts sum to its total row count.
    """
    return clean_tables.build_row_funnel(open_marts(spark, source))


def mart_consistency_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the mart rows that fail referential integrity or validity checks.

    Returns one row per rule, with the number of rows checked and failed. Use it to see how many
    rows an inner join between two marts would drop.
    """
    return clean_tables.check_consistency(open_marts(spark, source))


def reused_photo_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find image URLs reused across visits, which the image mart hides by deduplicating on URL.

    Returns one row per URL, with distinct counts of images, visits, stores and agents, and the
    local start times of the first and last visits.
    """
    marts = open_marts(spark, source)
    return reused_photos.find_reused_urls(marts.raw["app_images"], marts.visits)


def photo_reuse_rings(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components (rings) of visits linked by reused image URLs.

    Returns one row per visit that shares a URL. Each ring is identified by its lowest visit id. A
    ring that spans multiple agents suggests that they are sharing photos.
    """
    marts = open_marts(spark, source)
    return reused_photos.find_reuse_rings(marts.raw["app_images"], marts.visits)


def duplicate_store_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Transitively cluster active stores that share a name and are within 50 m of each other.

    Each cluster is identified by its lowest store id. Names are trimmed and compared
    case-insensitively. A store without a name or valid coordinates forms a singleton cluster.
    """
    return duplicate_stores.cluster_duplicate_stores(open_marts(spark, source).stores)


def store_location_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find active stores whose coordinates are missing, swapped or outside their centre's area.

    A store should be within 200 km of the median location of its distribution centre's stores;
    ``distance_km`` is its distance from that point. ``fault`` is ``swapped`` if swapping latitude
    and longitude would put it in range, otherwise ``unlocated`` or ``out_of_range``.
    """
    return store_locations.find_misplaced_stores(open_marts(spark, source).stores)
