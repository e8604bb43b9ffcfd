"""Detect invalid store coordinates, which distort travel legs and duplicate detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from shelfline.functions.geo import distance_m, location
from shelfline.operators.scans import Scan, apply_per_group

DELIVERY_RANGE_KM = 200.0

_CEDI_KEY = ["cedi"]


def _with_median_location(stores: DataFrame, scan: Scan) -> DataFrame:
    """Add the median store location per distribution centre, which is robust to outliers."""
    for axis in ("lat", "lon"):
        stores = stores.withColumn(
            axis, when(col("cedi").isNotNull(), col("place")[axis])
        )
        stores = scan.lower_median(stores, _CEDI_KEY, axis, f"middle_{axis}")
    return stores.withColumn("middle", location(col("middle_lat"), col("middle_lon")))


def find_misplaced_stores(
    stores: DataFrame, range_km: float = DELIVERY_RANGE_KM
) -> DataFrame:
    """Return stores that have no valid location within delivery range.

    Stores without a distribution centre only need a valid location.
    """

    def distance_from_median_km(point: Column) -> Column:
        return distance_m(col("middle"), point) / 1000

    def is_plausible(point: Column) -> Column:
        return coalesce(distance_from_median_km(point) <= range_km, point.isNotNull())

    output_cols = ["store_id", "cedi", "latitude", "longitude"]
    latitude = col("latitude")
    longitude = col("longitude")
    point = col("place")
    locations_df = stores.select(
        *output_cols, location(latitude, longitude).alias("place")
    )
    fault = (
        when(is_plausible(location(longitude, latitude)), "swapped")
        .when(point.isNull(), "unlocated")
        .otherwise("out_of_range")
    )
    return (
        apply_per_group(locations_df, _CEDI_KEY, _with_median_location)
        .filter(~is_plausible(point))
        .select(
            *output_cols,
            fault.alias("fault"),
            distance_from_median_km(point).alias("distance_km"),
        )
    )
