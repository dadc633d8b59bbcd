"""Geospatial column functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are in range and not 0,0, which GPS receivers report without a fix."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def distance_km(start: Column, end: Column) -> Column:
    """Return the great-circle distance between two structs with ``latitude`` and ``longitude``."""
    delta_lat = F.radians(end["latitude"] - start["latitude"])
    delta_lon = F.radians(end["longitude"] - start["longitude"])
    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    haversine = F.pow(F.sin(delta_lat / 2), 2) + cos_lat_product * F.pow(
        F.sin(delta_lon / 2), 2
    )
    return F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine))) * (
        2 * EARTH_RADIUS_KM
    )
