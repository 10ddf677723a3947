"""Distances and directions on a spherical Earth."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MI = 3958.8


class LatLonColumns(NamedTuple):
    """Names of a table's latitude and longitude columns, with values in degrees."""

    lat: str
    lon: str


def chord_length(miles: float) -> float:
    """Convert a great-circle distance in miles to a chord length on the unit sphere."""
    return 2 * math.sin(min(miles / EARTH_RADIUS_MI, math.pi) / 2)


def distance_mi(start: LatLonColumns, end: LatLonColumns) -> Column:
    """Return the great-circle distance in miles, or null if any coordinate is null.

    Uses the haversine formula written as a sum of two squares. The textbook form loses half its precision to
    cancellation when a latitude is out of range, as happens when an editor swaps the coordinates.
    """
    half_delta_lon = f"radians({end.lon} - {start.lon}) / 2"
    haversine = f"""pow(sin(radians({end.lat} - {start.lat}) / 2) * cos({half_delta_lon}), 2)
        + pow(cos(radians({end.lat} + {start.lat}) / 2) * sin({half_delta_lon}), 2)"""
    all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in (*start, *end))
    return F.expr(
        f"if({all_not_null}, {2 * EARTH_RADIUS_MI}D * asin(sqrt(least(1, {haversine}))), NULL)"
    )


def unit_vector(point: LatLonColumns, prefix: str) -> dict[str, Column]:
    """Convert a point to a unit vector with columns `<prefix>x`, `<prefix>y` and `<prefix>z`.

    Vectors have no discontinuity at the antimeridian or the poles, and out-of-range coordinates wrap around.
    """
    return {
        f"{prefix}x": F.expr(f"cos(radians({point.lat})) * cos(radians({point.lon}))"),
        f"{prefix}y": F.expr(f"cos(radians({point.lat})) * sin(radians({point.lon}))"),
        f"{prefix}z": F.expr(f"sin(radians({point.lat}))"),
    }


def vector_to_lat_lon(prefix: str, output_columns: LatLonColumns) -> dict[str, Column]:
    """Convert a vector to latitude and longitude. The vector does not need to be normalized."""
    return {
        output_columns.lat: F.expr(
            f"degrees(atan2({prefix}z, hypot({prefix}x, {prefix}y)))"
        ),
        output_columns.lon: F.expr(f"degrees(atan2({prefix}y, {prefix}x))"),
    }
