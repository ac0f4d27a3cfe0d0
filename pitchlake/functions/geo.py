"""Spherical geometry. Coordinate arguments are names of columns in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
EARTH_RADIUS_MILES = 3958.8


def haversine_distance(
    lat_a: str, lon_a: str, lat_b: str, lon_b: str, radius: float
) -> Column:
    """Return the haversine distance in the unit of ``radius``: exactly 0 for equal points, null for null input."""
    haversine = F.expr(
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    clamped = F.when(haversine > 1, 1.0).otherwise(F.abs(haversine))
    return F.asin(F.sqrt(clamped)) * (2 * radius)


def unit_vector(lat: str, lon: str) -> tuple[Column, Column, Column]:
    """Convert coordinates to a Cartesian unit vector, which avoids special cases at the poles and the date line."""
    return (
        F.expr(f"cos(radians({lat})) * cos(radians({lon}))"),
        F.expr(f"cos(radians({lat})) * sin(radians({lon}))"),
        F.expr(f"sin(radians({lat}))"),
    )
