"""Geospatial expressions for distances between stores, using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, struct, when

EARTH_RADIUS_M = 6_371_000.0


def location(latitude: Column, longitude: Column) -> Column:
    """Build a ``(lat, lon)`` struct; null for out-of-range values or the GPS default (0, 0)."""
    is_in_range = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    is_nonzero = (latitude != 0) | (longitude != 0)
    return when(
        is_in_range & is_nonzero, struct(latitude.alias("lat"), longitude.alias("lon"))
    )


def distance_m(a: Column, b: Column) -> Column:
    """Return the great-circle (haversine) distance in metres; null if either location is null."""
    lat_term = sin(radians(b["lat"] - a["lat"]) / 2) ** 2
    lon_term = sin(radians(b["lon"] - a["lon"]) / 2) ** 2
    haversine = lat_term + lon_term * cos(radians(a["lat"])) * cos(radians(b["lat"]))
    return (
        2 * EARTH_RADIUS_M * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_ecef(point: Column) -> dict[str, Column]:
    """Convert a location to Earth-centred, Earth-fixed (ECEF) coordinates in metres.

    These coordinates have no discontinuities at the poles or the antimeridian.
    """
    lat = radians(point["lat"])
    lon = radians(point["lon"])
    return {
        "x": EARTH_RADIUS_M * cos(lat) * cos(lon),
        "y": EARTH_RADIUS_M * cos(lat) * sin(lon),
        "z": EARTH_RADIUS_M * sin(lat),
    }
