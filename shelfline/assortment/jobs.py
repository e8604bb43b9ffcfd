"""Reports on the products detected in stores."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.assortment import affinities, changes, presence, scorecard
from shelfline.marts.graph import Source, open_marts


def share_of_shelf(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each object's share of all facings per distribution centre and month.

    The total includes competitors' facings. ``share_rank`` is 1 for the object with the most
    facings; ties share a rank. Unknown and inactive stores are grouped under a null centre.
    """
    return presence.compute_shelf_shares(open_marts(spark, source).sightings_by_cedi)


def product_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute numeric distribution: the share of photographed stores where a product was detected.

    Returns one row per month and detectable product, including products not found in any store.
    """
    marts = open_marts(spark, source)
    return presence.compute_numeric_distribution(marts.sightings, marts.products)


def store_presentation_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each store's monthly facings by pack size: family, single-serve, mixed and unlisted.

    An object is unlisted if it has no matching product. Each facing is counted in exactly one
    class, even if its object maps to multiple products or questions.
    """
    marts = open_marts(spark, source)
    return presence.compute_pack_size_mix(marts.sightings, marts.products)


def store_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Report own-product share of shelf and core range coverage per store and month.

    Own objects are those in the product mart. The core range consists of the detectable products
    that ``app_must_stock`` lists for the store's normalised business type. ``core_coverage`` is
    null if the core range is empty.
    """
    marts = open_marts(spark, source)
    core_range = scorecard.build_core_range(
        marts.raw["app_must_stock"], marts.raw["catalog_entries"]
    )
    return scorecard.build_scorecards(
        marts.sightings, marts.stores, marts.products, core_range
    )


def approx_store_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the weekly and cumulative number of distinct stores where each object was detected.

    Both estimates use HyperLogLog sketches with a standard error below 1%; ``facings`` is exact.
    """
    return presence.estimate_store_reach(open_marts(spark, source).sightings)


def out_of_stock_events(spark: SparkSession, source: Source) -> DataFrame:
    """Find objects detected in two consecutive photographed visits but missing from the next.

    Returns one row per stock-out, at the store's first photographed visit without the object, with
    the facings from the previous one. ``back_date`` is the date the object was next detected, or
    null if the stock-out is ongoing.
    """
    return changes.find_stock_outs(open_marts(spark, source).sightings)


def stock_out_recovery(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the share of each object's stock-outs still ongoing after a given number of days.

    Returns one row per object and duration in ``days`` at which a stock-out ended or was censored,
    with the number at risk (``open_spells``) and the number ``restocked`` at that duration.
    """
    return changes.estimate_recovery_curves(open_marts(spark, source).sightings)


def shelf_change_between_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Count the objects added, removed and kept since the store's previous photographed visit.

    ``similarity`` is the Jaccard similarity weighted by facings: 1 if every object's facings are
    unchanged, and 0 if the visits have no objects in common. A store's first visit is omitted.
    """
    marts = open_marts(spark, source)
    return changes.detect_shelf_changes(marts.sightings, marts.raw["app_visits"])


def frequent_object_sets(spark: SparkSession, source: Source) -> DataFrame:
    """Find frequent itemsets of two to four objects that co-occur in photos.

    An itemset must appear in at least ten photos and have a support of at least 1/500. ``lift`` is
    the ratio of its observed support to the support expected if its objects were independent.
    """
    return affinities.find_frequent_itemsets(open_marts(spark, source).detections)


def similar_store_assortments(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of stores whose assortments have a Jaccard similarity of at least 0.6.

    ``similarity`` is computed exactly over all objects ever detected in each store, and there are
    no false negatives. Stores with fewer than ten objects are excluded.
    """
    return affinities.find_similar_stores(open_marts(spark, source).sightings)
