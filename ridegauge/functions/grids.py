"""Map the `longitude` and `latitude` columns to square and hexagonal grid cells."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridegauge.functions.numbers import is_finite

CELL_COLUMNS = ("cell_x", "cell_y")
MAP_ZOOM = 7
HEX_RADIUS = 0.005


def has_valid_coordinates() -> Column:
    """Check that both coordinates are finite. Spark would otherwise assign a NaN coordinate to cell 0."""
    return is_finite(F.col("longitude")) & is_finite(F.col("latitude"))


def square_cell(zoom: int = MAP_ZOOM) -> list[Column]:
    """Return `cell_x` and `cell_y` at `2 ** zoom` cells per degree. Powers of two make the cells nest exactly."""
    scale = 2.0**zoom
    return [
        F.floor(F.col("longitude") * scale).alias("cell_x"),
        F.floor(F.col("latitude") * scale).alias("cell_y"),
    ]


def ancestor_cell(levels_up: Column) -> list[Column]:
    """Return `cell_x` and `cell_y` of the ancestor cell `levels_up` zoom levels above the current one."""
    return [
        F.call_function("shiftright", F.col(axis), levels_up).alias(axis)
        for axis in CELL_COLUMNS
    ]


def hex_cell(radius: float = HEX_RADIUS) -> Column:
    """Return a struct with the axial coordinates `hex_q` and `hex_r` of the nearest pointy-top hexagon centre.

    The nearest centre is in the row directly below or above the point. Ties are broken by lowest row,
    then lowest column.
    """
    x, y = F.col("longitude"), F.col("latitude")
    width = radius * math.sqrt(3)
    row_height = radius * 1.5

    def find_nearest_in_row(row: Column) -> Column:
        column = F.ceil(x / width - row / 2 - 0.5)
        dx = x - width * (column + row / 2)
        dy = y - row_height * row
        return F.struct(
            (dx * dx + dy * dy).alias("gap"), row.alias("hex_r"), column.alias("hex_q")
        )

    return F.least(
        find_nearest_in_row(F.floor(y / row_height)),
        find_nearest_in_row(F.ceil(y / row_height)),
    )
