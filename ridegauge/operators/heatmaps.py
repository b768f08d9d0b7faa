"""Grid-based match rates, which require no zone definitions and include every point."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.functions.clock import PERIOD_SECONDS, night, period_start
from ridegauge.functions.grids import (
    CELL_COLUMNS,
    HEX_RADIUS,
    MAP_ZOOM,
    ancestor_cell,
    hex_cell,
    square_cell,
)
from ridegauge.operators.components import connected_components
from ridegauge.operators.rates import (
    compute_attempt_rates,
    aggregate_both_sides,
    compute_entity_rates,
    merge_rates,
    deduplicate_entities,
)
from ridegauge.sources.scratch import materialize

_NEIGHBOURHOOD = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def square_heatmap(
    points: DataFrame, zoom: int = MAP_ZOOM, period: int = PERIOD_SECONDS
) -> DataFrame:
    """Compute entity rates for both sides, with one row per square cell and period."""
    return aggregate_both_sides(
        deduplicate_entities(points, "side", *square_cell(zoom), period_start(period)),
        *CELL_COLUMNS,
        "period_start"
    )


def hex_heatmap(
    points: DataFrame, radius: float = HEX_RADIUS, period: int = PERIOD_SECONDS
) -> DataFrame:
    """Compute entity rates per side, hexagonal cell and period."""
    hex_points = points.withColumn("hexagon", hex_cell(radius)).select(
        "*", "hexagon.hex_q", "hexagon.hex_r"
    )
    return compute_entity_rates(
        hex_points, "side", "hex_q", "hex_r", period_start(period)
    )


def build_zoom_pyramid(
    points: DataFrame, min_zoom: int = 5, max_zoom: int = 10
) -> DataFrame:
    """Compute attempt rates per side, night and cell at `max_zoom`, then roll them up to each coarser zoom level."""
    max_zoom_rates = compute_attempt_rates(
        points, "side", night(), *square_cell(max_zoom)
    )
    return _roll_up_zoom_levels(max_zoom_rates, min_zoom, max_zoom, "side", "night")


def adaptive_cells(
    pickups: DataFrame, capacity: int = 50, max_zoom: int = 14
) -> DataFrame:
    """Return the leaves of a quadtree that splits cells with more than `capacity` pickups, up to `max_zoom`.

    Counts never decrease towards the root, so a cell is a leaf if and only if its parent is split and it
    is not. All levels can therefore be evaluated at once, without iterating.
    """
    cells = _roll_up_zoom_levels(
        compute_attempt_rates(pickups, *square_cell(max_zoom)), 0, max_zoom
    )
    parent_window = Window.partitionBy(
        "zoom", *[F.shiftright(axis, 1) for axis in CELL_COLUMNS]
    )
    is_in_tree = (F.col("zoom") == 0) | (F.col("parent_total") > capacity)
    is_split = (F.col("zoom") < max_zoom) & (F.col("total") > capacity)
    with_parent_totals = cells.withColumn(
        "parent_total", F.sum("total").over(parent_window)
    )
    return with_parent_totals.filter(is_in_tree & ~is_split).drop("parent_total")


def smooth_with_neighbours(points: DataFrame, zoom: int = MAP_ZOOM) -> DataFrame:
    """Compute nightly entity rates per cell, smoothing counts with a 3x3 kernel (centre 4, edges 2, corners 1)."""
    contributions = _replicate_to_neighbours(
        compute_entity_rates(points, "side", night(), *square_cell(zoom)),
        _NEIGHBOURHOOD,
    )
    weight = (2 - F.abs("dx")) * (2 - F.abs("dy"))
    return (
        contributions.groupBy("side", "night", *CELL_COLUMNS)
        .agg(
            F.sum(F.when(weight == 4, F.col("total")).otherwise(0)).alias("own_total"),
            F.sum(weight * F.col("matched")).alias("weighted_matched"),
            F.sum(weight * F.col("total")).alias("weighted_total"),
        )
        .withColumn("rate", F.col("weighted_matched") / F.col("weighted_total"))
    )


def shortage_regions(requests: DataFrame, zoom: int = MAP_ZOOM) -> DataFrame:
    """Find each night's connected regions of cells whose request match rate is below 2/3."""
    cell_rates = compute_entity_rates(requests, night(), *square_cell(zoom))
    node_id = F.concat_ws(" ", *CELL_COLUMNS)
    shortage_cells = materialize(
        cell_rates.filter(3 * F.col("matched") < 2 * F.col("total")).withColumn(
            "node", node_id
        )
    )
    forward_neighbours = _replicate_to_neighbours(
        shortage_cells, [offset for offset in _NEIGHBOURHOOD if offset > (0, 0)]
    )
    edges = forward_neighbours.join(
        shortage_cells, ["night", *CELL_COLUMNS], "left_semi"
    ).select("night", "node", node_id.alias("other"))
    return (
        shortage_cells.join(
            connected_components(edges, "night"), ["night", "node"], "left"
        )
        .groupBy("night", F.coalesce("component", "node"))
        .agg(
            F.min(F.struct(*CELL_COLUMNS)).alias("corner"),
            F.count("*").alias("n_cells"),
            F.sum("matched").alias("matched"),
            F.sum("total").alias("total"),
        )
        .select("night", "corner.*", "n_cells", "matched", "total")
    )


def _roll_up_zoom_levels(
    max_zoom_rates: DataFrame, min_zoom: int, max_zoom: int, *keys: str
) -> DataFrame:
    exploded = max_zoom_rates.withColumn(
        "zoom", F.explode(F.sequence(F.lit(min_zoom), F.lit(max_zoom)))
    )
    return merge_rates(
        exploded, *keys, "zoom", *ancestor_cell(max_zoom - F.col("zoom"))
    )


def _replicate_to_neighbours(
    cells: DataFrame, offsets: list[tuple[int, int]]
) -> DataFrame:
    """Replicate each row once per `(dx, dy)` offset, shifting its cell coordinates by that offset."""
    offset_array = F.array(
        *[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in offsets]
    )
    shifted_columns = {
        "cell_x": F.try_add("cell_x", "dx"),
        "cell_y": F.try_add("cell_y", "dy"),
    }
    return (
        cells.select("*", F.inline(offset_array))
        .withColumns(shifted_columns)
        .dropna(subset=list(CELL_COLUMNS))
    )
