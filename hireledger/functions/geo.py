"""Geospatial distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireledger.functions.values import as_column

EARTH_RADIUS_KM = 6371.0


def great_circle_km(origin: Column | str, destination: Column | str) -> Column:
    """Return the haversine distance in km between two latitude/longitude structs, or null if either is null."""
    origin = as_column(origin)
    destination = as_column(destination)
    lat1 = F.radians(origin.latitude)
    lat2 = F.radians(destination.latitude)
    sin_half_dlat = F.sin((lat2 - lat1) / 2)
    sin_half_dlon = F.sin(
        (F.radians(destination.longitude) - F.radians(origin.longitude)) / 2
    )
    half_chord = F.sqrt(
        sin_half_dlat * sin_half_dlat
        + F.cos(lat1) * F.cos(lat2) * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )
