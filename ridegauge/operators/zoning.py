"""Evaluate zones against traffic: coverage gaps, overlaps, cross-zone flows and rezoning impact."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.functions import geometry
from ridegauge.operators.attempts import POINT_COLUMNS, SIDES
from ridegauge.operators.joins import join_aggregate, with_join_hint
from ridegauge.operators.rates import compute_attempt_rates
from ridegauge.operators.spatial import ShapeIndex, index_shapes
from ridegauge.operators.trapezoids import x_at
from ridegauge.sources.scratch import materialize

TIE_TOLERANCE_DEGREES = 1e-9
MIN_OVERLAP = 1e-9

# Number of cells across the zones' extent, from finest to coarsest grid. The last is one cell covering the plane.
_GRID_LEVELS = (64, 16, 4, 1, 0)
_EDGE_BYTES = 96


def compute_cross_zone_rates(attempts: DataFrame, zones: ShapeIndex) -> DataFrame:
    """Compute attempt rates by `request_zone` and `driver_zone`, with each pair's share of the request zone's matches."""
    for side in SIDES:
        attempts = zones.locate(
            attempts,
            f"{side}_zone",
            f"{side}_longitude",
            f"{side}_latitude",
            keep_uncovered=True,
        )
    share = F.try_divide(
        "matched", F.sum("matched").over(Window.partitionBy("request_zone"))
    )
    return compute_attempt_rates(attempts, "request_zone", "driver_zone").withColumn(
        "supply_share", share
    )


def build_crosswalk(
    pickups: DataFrame, current_zones: ShapeIndex, draft_zones: ShapeIndex
) -> DataFrame:
    """Compute the distribution of each current zone's pickups across draft zones. A null name means no zone."""
    point_counts = materialize(pickups.groupBy(*POINT_COLUMNS).count())
    located = current_zones.locate(point_counts, keep_uncovered=True)
    totals = located.groupBy(F.col("zone_name").alias("of_zone")).agg(
        F.sum("count").alias("zone_pickups")
    )
    return (
        draft_zones.locate(located, "draft_name", keep_uncovered=True)
        .groupBy("zone_name", "draft_name")
        .agg(F.sum("count").alias("n_pickups"))
        .join(totals, F.col("zone_name").eqNullSafe(F.col("of_zone")))
        .select(
            "zone_name",
            "draft_name",
            "n_pickups",
            (F.col("n_pickups") / F.col("zone_pickups")).alias("share"),
        )
    )


def find_uncovered_pickups(pickups: DataFrame, polygons: DataFrame) -> DataFrame:
    """Return the pickups outside every zone, each with its `nearest_zone` and `distance_deg`."""
    located = index_shapes(polygons, "zone_name").locate(pickups, keep_uncovered=True)
    uncovered = located.filter(F.col("zone_name").isNull()).select(
        "request_id", *POINT_COLUMNS, F.col("is_match").alias("served")
    )
    uncovered = materialize(uncovered)
    nearest = find_nearest_zones(uncovered.select(*POINT_COLUMNS).distinct(), polygons)
    return join_aggregate(uncovered, nearest, POINT_COLUMNS, "left").select(
        *uncovered.columns, "nearest_zone", "distance_deg"
    )


def find_nearest_zones(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Find the zone with the nearest edge to each distinct point, at any distance. Break near ties by name.

    Edges are indexed in a multi-resolution grid, under every cell within one cell of their bounding box.
    The first pass samples one edge from the point's cell at each resolution to get an upper bound on the
    distance. The second checks every edge in its cell in the finest grid whose cells are wider than that bound.
    """
    edges = materialize(
        polygons.select("zone_name", F.inline(geometry.polygon_edges("rings")))
    )
    extent, max_name_bytes = edges.selectExpr(
        "greatest(max(x1) - min(x1), max(y1) - min(y1))", "max(octet_length(zone_name))"
    ).first()
    scales = (
        [cells / extent for cells in _GRID_LEVELS]
        if extent and math.isfinite(extent)
        else [0.0]
    )

    edge_index = edges.withColumn("scale", F.explode(F.lit(scales)))
    for axis in "xy":
        cell_range = f"sequence(floor(least({axis}1, {axis}2) * scale) - 1, floor(greatest({axis}1, {axis}2) * scale) + 1)"
        edge_index = edge_index.selectExpr("*", f"explode({cell_range}) AS cell_{axis}")
    max_index_bytes = edge_index.count() * (_EDGE_BYTES + (max_name_bytes or 0))
    cell_keys = ["scale", "cell_x", "cell_y"]

    def compute_edge_distances(
        scaled_points: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        cell_exprs = (
            "floor(longitude * scale) AS cell_x",
            "floor(latitude * scale) AS cell_y",
        )
        pairs = scaled_points.selectExpr("*", *cell_exprs).join(
            with_join_hint(candidates, max_index_bytes), cell_keys
        )
        return pairs.withColumn("distance", geometry.distance_to_edge(*POINT_COLUMNS))

    samples = (
        edge_index.groupBy(*cell_keys)
        .agg(F.min(F.struct("x1", "y1", "x2", "y2")).alias("edge"))
        .select(*cell_keys, "edge.*")
    )
    distance_bounds = (
        compute_edge_distances(
            points.withColumn("scale", F.explode(F.lit(scales))), samples
        )
        .groupBy(*POINT_COLUMNS)
        .agg((F.min("distance") + 2 * TIE_TOLERANCE_DEGREES).alias("bound"))
        .withColumn(
            "scale",
            F.coalesce(
                *[F.when(F.col("bound") * scale < 1, scale) for scale in scales],
                F.lit(0.0),
            ),
        )
    )
    return (
        compute_edge_distances(distance_bounds, edge_index)
        .filter("distance <= bound")
        .groupBy(*POINT_COLUMNS, "zone_name")
        .agg(F.min("distance").alias("distance"))
        .withColumn(
            "distance_deg", F.min("distance").over(Window.partitionBy(*POINT_COLUMNS))
        )
        .filter(F.col("distance") <= F.col("distance_deg") + TIE_TOLERANCE_DEGREES)
        .groupBy(*POINT_COLUMNS, "distance_deg")
        .agg(F.min("zone_name").alias("nearest_zone"))
    )


def find_overlaps(polygons: DataFrame, min_area: float = MIN_OVERLAP) -> DataFrame:
    """Find pairs of polygons, identified by `line_no`, that overlap by more than `min_area` square degrees.

    The overlap of two shapes is summed over the pairs of their trapezoids that share a grid cell. To avoid
    double counting, a pair is kept only in the cell containing the lower left corner of the intersection
    of its bounding boxes.
    """
    lines = materialize(
        polygons.select("line_no", "zone_name", "rings", geometry.shape_id("rings"))
    )
    index = index_shapes(lines, "shape_id")
    entries = index.grid.spread(index.pieces)
    a, b = (
        entries.select(
            *[F.col(name).alias(f"{side}_{name}") for name in entries.columns]
        )
        for side in "ab"
    )
    overlaps = (
        a.join(
            index.as_join_side(b),
            F.expr("a__cell = b__cell AND a_shape_id <= b_shape_id"),
        )
        .selectExpr(
            "*",
            "greatest(a_x_low, b_x_low) AS west",
            "least(a_x_high, b_x_high) AS east",
            "greatest(a_y_low, b_y_low) AS south",
            "least(a_y_high, b_y_high) AS north",
        )
        .filter(
            F.expr("west < east AND south < north")
            & (index.grid.cell_of("west", "south") == F.col("a__cell"))
        )
        .groupBy("a_shape_id", "b_shape_id")
        .agg(F.sum(_intersection_area()).alias("overlap_area"))
        .filter(F.col("overlap_area") > min_area)
    )
    for side in "ab":
        line_lookup = lines.select(
            F.col("shape_id").alias(f"{side}_shape_id"),
            F.struct("line_no", "zone_name").alias(side),
        )
        overlaps = overlaps.join(line_lookup, f"{side}_shape_id")
    return overlaps.filter(
        "a_shape_id != b_shape_id OR a.line_no < b.line_no"
    ).selectExpr(
        "least(a, b).line_no AS line_a",
        "greatest(a, b).line_no AS line_b",
        "least(a, b).zone_name AS name_a",
        "greatest(a, b).zone_name AS name_b",
        "overlap_area",
    )


def _intersection_area() -> Column:
    """Compute the intersection area of trapezoids `a` and `b` over the y range from `south` to `north`.

    At each y, the overlap is the width of `a` to the right of `b`'s left side, minus the width to the right
    of `b`'s right side. Both reduce to horizontal offsets between two lines, clamped at zero, whose means
    over the y range have a closed form.
    """

    def mean_positive_offset(side_a: str, side_b: str) -> Column:
        offsets = [
            F.expr(f"{x_at(f'a_{side_a}', y)} - {x_at(f'b_{side_b}', y)}")
            for y in ("south", "north")
        ]
        low = F.least(*offsets)
        high = F.greatest(*offsets)
        return (
            F.when(low >= 0, (low + high) / 2)
            .when(high > 0, high * high / (high - low) / 2)
            .otherwise(0.0)
        )

    width_past_left = mean_positive_offset("right", "left") - mean_positive_offset(
        "left", "left"
    )
    width_past_right = mean_positive_offset("right", "right") - mean_positive_offset(
        "left", "right"
    )
    return (width_past_left - width_past_right) * (F.col("north") - F.col("south"))
