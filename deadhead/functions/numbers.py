"""Numeric column expressions for totals and distances."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8


def is_finite(number: Column | str) -> Column:
    """Return true for finite values, false for infinity or NaN (which Spark sorts last), and null for null."""
    return F.abs(number) < math.inf


def total(column: Column | str) -> Column:
    """Sum ``column``, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def great_circle_miles(start: Column, end: Column) -> Column:
    """Return the haversine distance in miles between two structs of ``latitude`` and ``longitude`` in degrees."""
    delta_lat = F.radians(end["latitude"] - start["latitude"])
    delta_lon = F.radians(end["longitude"] - start["longitude"])
    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    haversine = F.sin(delta_lat / 2) ** 2 + cos_lat_product * F.sin(delta_lon / 2) ** 2
    # Floating-point error can push the value just outside [0, 1], where asin(sqrt(x)) is undefined.
    bounded = F.when(haversine > 1, 1.0).otherwise(F.abs(haversine))
    return 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(bounded))
