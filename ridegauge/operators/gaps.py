"""Find gaps between zones: enclosed areas that no polygon covers, where attempts are excluded from the rates.

The map is partitioned into horizontal bands with similar vertex counts. A sweep line decomposes each band's uncovered
area into trapezoids. Trapezoids that share a horizontal segment are linked, and each connected component is a gap.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.functions import geometry
from ridegauge.operators.components import connected_components
from ridegauge.operators.ordering import number_rows
from ridegauge.sources.scratch import materialize, materialize_with_count
from ridegauge.tasks import register_module_by_value

register_module_by_value(__name__)

MIN_GAP = 1e-9
MIN_BORDER = 1e-9
BAND_EDGES = 4000

# Coordinate differences below this many degrees are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-10
_CORNERS = ("bottom", "top", "bottom_left", "bottom_right", "top_left", "top_right")
_SIDES = ("left", "right")
_TRAPEZOID_TYPE = pa.struct(
    dict.fromkeys(_CORNERS, pa.float64()) | dict.fromkeys(_SIDES, pa.list_(pa.int64()))
)

# Indices of the coincident edges on the left and right of an uncovered region. A side with no edges is unbounded.
_SideBoundaries = tuple[tuple[int, ...], tuple[int, ...]]


def find_gaps(
    polygons: DataFrame, min_area: float = MIN_GAP, band_edges: int = BAND_EDGES
) -> DataFrame:
    """Find gaps larger than `min_area` square degrees between polygons (`line_no`, `rings`), largest first.

    Each gap has its `area`, `perimeter`, `compactness` (near 0 for slivers), bounding box, and the `line_nos` of the
    adjacent polygons. Uncovered parts of holes count as gaps, and gaps that touch only at a point are separate.
    """
    edges = polygons.select("line_no", F.inline(geometry.polygon_edges("rings")))
    upward_exprs = (
        "if(y1 <= y2, x1, x2) AS x1",
        "least(y1, y2) AS y1",
        "if(y1 <= y2, x2, x1) AS x2",
        "greatest(y1, y2) AS y2",
    )
    edges, n_edges = materialize_with_count(edges.selectExpr("line_no", *upward_exprs))
    trapezoids = _find_uncovered_trapezoids(edges, n_edges // band_edges + 1)
    trapezoids = materialize(
        trapezoids.withColumn("node", F.monotonically_increasing_id())
    )

    tops, bottoms = (
        trapezoids.selectExpr(
            "node", f"{base} AS y", f"{base}_left AS west", f"{base}_right AS east"
        )
        for base in ("top", "bottom")
    )
    adjacency = materialize(
        _horizontal_overlaps(tops, bottoms.withColumnRenamed("node", "other"))
    )
    horizontal_edges = edges.filter("y1 = y2").selectExpr(
        "line_no", "y1 AS y", "least(x1, x2) AS west", "greatest(x1, x2) AS east"
    )
    borders = _horizontal_overlaps(tops.union(bottoms), horizontal_edges)
    side_lengths = {
        side: f"hypot(top - bottom, top_{side} - bottom_{side})" for side in _SIDES
    }
    for side, length in side_lengths.items():
        borders = borders.union(
            trapezoids.selectExpr("node", f"explode(`{side}`)", length)
        )

    labels = trapezoids.select("node").join(
        connected_components(adjacency), "node", "left"
    )
    labels = materialize(
        labels.select("node", F.coalesce("component", "node").alias("gap"))
    )
    width_sum = "(bottom_right - bottom_left + top_right - top_left)"
    metrics = trapezoids.selectExpr(
        "node",
        f"{width_sum} / 2 * (top - bottom) AS area",
        f"{width_sum} + {' + '.join(side_lengths.values())} AS perimeter",
        "least(bottom_left, top_left) AS xmin",
        "greatest(bottom_right, top_right) AS xmax",
        "bottom AS ymin",
        "top AS ymax",
    ).unionByName(
        adjacency.selectExpr("node", "-2 * length AS perimeter"),
        allowMissingColumns=True,
    )
    agg_fns = {
        "area": F.sum,
        "perimeter": F.sum,
        "xmin": F.min,
        "xmax": F.max,
        "ymin": F.min,
        "ymax": F.max,
    }
    regions = (
        metrics.join(labels, "node")
        .groupBy("gap")
        .agg(*[fn(name).alias(name) for name, fn in agg_fns.items()])
    )
    adjacent_polygons = (
        borders.join(labels, "node")
        .groupBy("gap", "line_no")
        .agg(F.sum("length").alias("length"))
        .filter(F.col("length") > MIN_BORDER)
        .groupBy("gap")
        .agg(F.sort_array(F.collect_list("line_no")).alias("line_nos"))
    )
    enclosed = regions.filter(
        (F.col("area") > min_area) & (F.col("area") < math.inf)
    ).join(adjacent_polygons, "gap")
    return number_rows(
        materialize(enclosed), [], [F.desc("area"), "xmin", "ymin"]
    ).selectExpr(
        "int(position + 1) AS gap_no",
        "area",
        "perimeter",
        "4 * pi() * area / (perimeter * perimeter) AS compactness",
        *list(agg_fns)[2:],
        "line_nos",
    )


def _horizontal_overlaps(segments: DataFrame, other_segments: DataFrame) -> DataFrame:
    """Return the ids and overlap `length` of each pair of overlapping horizontal segments (`west` to `east` at `y`)."""
    other_segments = other_segments.withColumnsRenamed(
        {"west": "other_west", "east": "other_east"}
    )
    length = (F.least("east", "other_east") - F.greatest("west", "other_west")).alias(
        "length"
    )
    pairs = segments.join(other_segments, "y").select(
        segments.columns[0], other_segments.columns[0], length
    )
    return pairs.filter(F.col("length") > _ROUNDING_TOLERANCE)


def _find_uncovered_trapezoids(edges: DataFrame, n_bands: int) -> DataFrame:
    y_values = edges.select(F.explode(F.array("y1", "y2")).alias("y"))
    bounds = y_values.approxQuantile(
        "y", [band / n_bands for band in range(n_bands + 1)], 0.1 / n_bands
    ) or [0.0]
    # Extend the outer bands beyond the map, so concavities open at the top or bottom connect to the exterior.
    bounds = [bounds[0] - 1, *sorted(set(bounds[1:-1])), bounds[-1] + 1]

    def sweep_band(band: pa.Table) -> pa.Table:
        band_index = band["band"][0].as_py()
        trapezoids = _Band(band).pieces(bounds[band_index], bounds[band_index + 1])
        return pa.table(
            pa.RecordBatch.from_struct_array(
                pa.array(list(trapezoids), _TRAPEZOID_TYPE)
            )
        )

    inner_bounds = F.lit(bounds[1:-1]).cast("array<double>")
    first_band = F.size(F.filter(inner_bounds, lambda bound: bound < F.col("y1")))
    last_band = F.size(F.filter(inner_bounds, lambda bound: bound <= F.col("y2")))
    banded = edges.filter("y1 < y2").withColumn(
        "band", F.explode(F.sequence(first_band, last_band))
    )
    schema = ", ".join(
        [
            *[f"{name} double" for name in _CORNERS],
            *[f"`{side}` array<bigint>" for side in _SIDES],
        ]
    )
    return (
        banded.repartition(2 * n_bands, "band")
        .groupBy("band")
        .applyInArrow(sweep_band, schema)
    )


class _Band:
    """Sweep-line decomposition of one band, given the upward-oriented edges that intersect it."""

    def __init__(self, edges: pa.Table):
        self.lines, self.x1, self.y1, self.x2, self.y2 = (
            edges[column].to_numpy() for column in range(5)
        )

    def pieces(self, bottom: float, top: float) -> Iterator[tuple]:
        """Yield uncovered trapezoids, merged across consecutive slabs that have the same side boundaries."""
        active: dict[_SideBoundaries, float] = {}
        for y, regions_above in [*self._slabs(bottom, top), (top, set())]:
            for sides in active.keys() - regions_above:
                y_range = active.pop(sides), y
                corners = [
                    self._wall_at(side, corner_y, sign)
                    for corner_y in y_range
                    for side, sign in zip(sides, (-1, 1))
                ]
                yield *y_range, *corners, *[
                    self.lines[list(side)].tolist() for side in sides
                ]
            active = dict.fromkeys(regions_above, y) | active

    def _slabs(
        self, bottom: float, top: float
    ) -> Iterator[tuple[float, set[_SideBoundaries]]]:
        """Yield the y of each vertex or edge intersection in ascending order, with the uncovered regions above it."""
        y_values = np.unique(
            np.concatenate([self.y1, self.y2, [bottom, top]]).clip(bottom, top)
        )
        pending_slabs = list(pairwise(y_values))[::-1]
        while pending_slabs:
            low, high = pending_slabs.pop()
            edges = np.flatnonzero((self.y1 <= low) & (self.y2 >= high))
            x_values = np.stack([self._x_at(edges, low), self._x_at(edges, high)])
            order = np.argsort(x_values.sum(axis=0))
            widths = np.diff(x_values[:, order])
            low_widths, high_widths = widths[
                :, widths.min(axis=0) < -_ROUNDING_TOLERANCE
            ]
            crossings = np.unique(
                low + (high - low) * low_widths / (low_widths - high_widths)
            )
            if len(crossings := crossings[(low < crossings) & (crossings < high)]):
                pending_slabs += list(pairwise([low, *crossings, high]))[::-1]
            else:
                yield low, self._uncovered(
                    edges[order], widths.max(axis=0) > _ROUNDING_TOLERANCE
                )

    def _uncovered(
        self, edges: np.ndarray, is_separated: np.ndarray
    ) -> set[_SideBoundaries]:
        """Return the side boundaries of regions outside every polygon, applying the even-odd rule left to right."""
        if not len(edges):
            return {((), ())}
        depth_deltas = np.ones(len(edges), np.int64)
        depth_deltas[np.argsort(self.lines[edges], kind="stable")[1::2]] = -1
        side_ids = np.append(0, np.cumsum(is_separated))
        left_ids = [
            -1,
            *side_ids[:-1][is_separated & (np.cumsum(depth_deltas)[:-1] == 0)],
            side_ids[-1],
        ]
        return {
            tuple(
                tuple(sorted(edges[side_ids == side].tolist()))
                for side in (left, left + 1)
            )
            for left in left_ids
        }

    def _wall_at(self, side: tuple[int, ...], y: float, unbounded_sign: int) -> float:
        return float(self._x_at(side[0], y)) if side else unbounded_sign * math.inf

    def _x_at(self, edges: np.ndarray | int, y: float) -> np.ndarray:
        x1 = self.x1[edges]
        y1 = self.y1[edges]
        x2 = self.x2[edges]
        y2 = self.y2[edges]
        return np.where(y == y2, x2, x1 + (y - y1) * (x2 - x1) / (y2 - y1))
