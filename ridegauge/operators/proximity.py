"""Geospatial distance joins, implemented as equi-joins on neighbouring cells of a 3D grid.

Both sides need `longitude`, `latitude` and the columns of `sphere.position()`. In the results, the
query side is aliased as `a` and the target side as `b`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.functions import sphere
from ridegauge.functions.sphere import AXES
from ridegauge.operators.attempts import POINT_COLUMNS

# Rounding tolerance in metres for distance bounds, which are only used to prune candidates.
DISTANCE_TOLERANCE = 1e-6


def join_within_distance(
    queries: DataFrame, targets: DataFrame, join_key: str, radius_metres: float
) -> DataFrame:
    """Join each query point to the targets with the same `join_key` that are at most `radius_metres` away."""
    max_chord = sphere.chord_length(radius_metres) + DISTANCE_TOLERANCE
    squared_chord = F.expr(
        " + ".join(f"(a.{axis} - b.{axis}) * (a.{axis} - b.{axis})" for axis in AXES)
    )
    return find_candidate_pairs(queries, targets, join_key, max_chord).filter(
        (squared_chord <= max_chord**2) & (pair_distance_metres() <= radius_metres)
    )


def find_candidate_pairs(
    queries: DataFrame, targets: DataFrame, join_key: str, max_chord: float
) -> DataFrame:
    """Return a superset of the pairs within `max_chord`. Cells are twice that wide, so a query probes two per axis."""
    for axis in AXES:
        lower_cell = F.floor(F.col(axis) / (2 * max_chord) - 0.5)
        queries = queries.withColumn(
            f"block_{axis}", F.explode(F.array(lower_cell, lower_cell + 1))
        )
        targets = targets.withColumn(
            f"block_{axis}", F.floor(F.col(axis) / (2 * max_chord))
        )
    return queries.alias("a").join(
        targets.alias("b").hint("merge"),
        [join_key, *[f"block_{axis}" for axis in AXES]],
    )


def pair_distance_metres() -> Column:
    """Return the haversine distance between the two points of a joined pair."""
    return sphere.haversine_metres(
        "a.longitude", "a.latitude", "b.longitude", "b.latitude"
    )


def box_key(group_key: str, side_metres: float) -> Column:
    """Return a composite key of `group_key` and the point's grid cell, a cube with side length `side_metres`."""
    return F.struct(group_key, sphere.cube(side_metres).alias("cube"))


def aggregate_boxes(
    points: DataFrame, group_key: str, side_metres: float, parent_side_metres: float
) -> DataFrame:
    """Return a representative point for each `box`, with the bounds of its points and its enclosing `parent` box.

    No two points in a box are further apart than its `size`. `parent_side_metres` is `side_metres` times a power of two.
    """
    sample = F.struct(
        *POINT_COLUMNS, *[name for name in points.columns if name not in POINT_COLUMNS]
    )
    size_sql = " + ".join(f"({axis}_high - {axis}_low)" for axis in AXES)
    return (
        points.groupBy(
            box_key(group_key, side_metres).alias("box"),
            box_key(group_key, parent_side_metres).alias("parent"),
        )
        .agg(
            F.min(sample).alias("sample"),
            *[F.min(axis).alias(f"{axis}_low") for axis in AXES],
            *[F.max(axis).alias(f"{axis}_high") for axis in AXES],
        )
        .selectExpr("*", "sample.*", f"{size_sql} AS size")
        .drop("sample")
    )
