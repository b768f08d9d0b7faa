"""Distance calculations using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0
AXES = ("x", "y", "z")


def haversine_metres(
    longitude_a: str, latitude_a: str, longitude_b: str, latitude_b: str
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    haversine = F.expr(f"""pow(sin(radians({latitude_b} - {latitude_a}) / 2), 2)
            + cos(radians({latitude_a})) * cos(radians({latitude_b}))
              * pow(sin(radians({longitude_b} - {longitude_a}) / 2), 2)""")
    return (
        2
        * EARTH_RADIUS
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(F.abs(haversine))))
    )


def pickup_metres() -> Column:
    """Return the distance in metres between an attempt's request and driver locations."""
    return haversine_metres(
        "request_longitude", "request_latitude", "driver_longitude", "driver_latitude"
    )


def position() -> dict[str, Column]:
    """Convert the `longitude` and `latitude` columns to Earth-centred Cartesian `x`, `y` and `z` in metres.

    Cubic grid cells in this space have a uniform size, so distance searches need no special handling for
    the poles, the antimeridian or out-of-range coordinates.
    """
    longitude = F.radians("longitude")
    latitude = F.radians("latitude")
    xy_radius = EARTH_RADIUS * F.cos(latitude)
    return {
        "x": xy_radius * F.cos(longitude),
        "y": xy_radius * F.sin(longitude),
        "z": EARTH_RADIUS * F.sin(latitude),
    }


def chord_length(arc_metres: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line chord length, in metres."""
    return (
        2 * EARTH_RADIUS * math.sin(min(arc_metres / (2 * EARTH_RADIUS), math.pi / 2))
    )


def cube(cell_size: float) -> Column:
    """Return the `struct<x, y, z>` index of a position's cubic grid cell, with `cell_size` in metres."""
    return F.struct(*[F.floor(F.col(axis) / cell_size).alias(axis) for axis in AXES])
