"""Point-in-polygon join, implemented as an equi-join on grid cells.

Shapes are decomposed into trapezoids, and each trapezoid is indexed by the grid cells it overlaps. A point
costs one hash lookup and a few comparisons, all inside whole-stage code generation, regardless of the
number of polygons and vertices. As long as the index can be broadcast, the points are not shuffled, so
spatial skew has no effect.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ridegauge.operators.joins import BROADCAST_LIMIT, with_join_hint
from ridegauge.operators.trapezoids import FIELDS, holds, decompose_polygons
from ridegauge.sources.scratch import materialize_with_metrics

_MIN_ENTRIES = 30_000
_ENTRIES_PER_PIECE = (12, 8, 5)
_ENTRY_BYTES = 136
_MAX_CELLS_ACROSS = 2**30


@dataclass(frozen=True)
class Grid:
    """A uniform grid over a bounding box. Cell ids are row-major indices, as a single long is the fastest join key."""

    x_low: float
    x_high: float
    y_low: float
    y_high: float
    columns: int
    rows: int

    def cell_of(self, x: str, y: str) -> Column:
        """Return the cell id of a point, or null if it is outside the bounding box."""
        in_bounds = f"{_between_sql(x, self.x_low, self.x_high)} AND {_between_sql(y, self.y_low, self.y_high)}"
        return F.expr(
            f"CASE WHEN {in_bounds} THEN {self._row(y)} * {self.columns} + {self._column(x)} END"
        )

    def spread(self, boxes: DataFrame) -> DataFrame:
        """Explode each box (`x_low`, `x_high`, `y_low`, `y_high`) into one row per `_cell` it overlaps."""
        return (
            boxes.selectExpr(
                "*",
                f"explode(sequence({self._row('y_low')}, {self._row('y_high')})) AS _row",
            )
            .selectExpr(
                "*",
                f"explode(sequence({self._column('x_low')}, {self._column('x_high')})) AS _column",
            )
            .selectExpr(
                "* EXCEPT (_row, _column)", f"_row * {self.columns} + _column AS _cell"
            )
        )

    def _column(self, x: str) -> str:
        return _cell_index_sql(x, self.x_low, self.x_high, self.columns)

    def _row(self, y: str) -> str:
        return _cell_index_sql(y, self.y_low, self.y_high, self.rows)


@dataclass(frozen=True)
class ShapeIndex:
    """A grid index of polygons, with materialized trapezoids and their `fingerprint`. Build it with `index_shapes`."""

    polygons: DataFrame
    pieces: DataFrame
    fingerprint: int
    key: str
    grid: Grid
    size_bound: float
    broadcast_limit: int

    def locate(
        self,
        points: DataFrame,
        output_column: str | None = None,
        x: str = "longitude",
        y: str = "latitude",
        keep_uncovered: bool = False,
    ) -> DataFrame:
        """Return one row per point and covering shape (boundary included), with the shape's key in `output_column`.

        Uncovered points are dropped, or kept with a null key if `keep_uncovered` is set. `points` may be a stream.
        """
        entries = self.grid.spread(self.pieces).selectExpr(
            "_cell", f"{self.key} AS _key", *FIELDS
        )
        join_condition = (self.grid.cell_of(x, y) == F.col("_cell")) & F.expr(
            holds(x, y)
        )
        joined = points.join(
            self.as_join_side(entries),
            join_condition,
            "left" if keep_uncovered else "inner",
        )
        return joined.drop("_cell", *FIELDS).withColumnRenamed(
            "_key", output_column or self.key
        )

    def as_join_side(self, entries: DataFrame) -> DataFrame:
        """Hint a broadcast join if the index entries fit the broadcast limit, and a shuffle join otherwise."""
        return with_join_hint(entries, self.size_bound, self.broadcast_limit)


def index_shapes(
    polygons: DataFrame, key: str, broadcast_limit: int = BROADCAST_LIMIT
) -> ShapeIndex:
    """Index valid polygons, given as `key` and `rings`. Polygons that share a key form one shape.

    Shapes are decomposed and materialized once, so the index can be reused across joins and micro-batches.
    Metrics collected during materialization determine the grid and bound the size of the join side.
    """
    trapezoids, metrics = materialize_with_metrics(
        decompose_polygons(polygons, key),
        pieces="count(*)",
        width="sum(abs(x_high - x_low))",
        height="sum(y_high - y_low)",
        area="sum(abs(x_high - x_low) * (y_high - y_low))",
        x_low="min(x_low)",
        x_high="max(x_high)",
        y_low="min(y_low)",
        y_high="max(y_high)",
        key_bytes=f"max(octet_length(string({key})))",
        fingerprint=f"bit_xor(xxhash64({key}, {', '.join(FIELDS)}))",
    )
    if metrics.pieces == 0:
        return ShapeIndex(
            polygons,
            trapezoids,
            0,
            key,
            Grid(0.0, 0.0, 0.0, 0.0, 1, 1),
            0,
            broadcast_limit,
        )
    # A coarser grid adds a few comparisons per point, which is far cheaper than shuffling the points.
    for entries_per_trapezoid in _ENTRIES_PER_PIECE:
        grid = _choose_grid(
            metrics, max(_MIN_ENTRIES, entries_per_trapezoid * metrics.pieces)
        )
        size_bound = _max_index_entries(metrics, grid) * (
            _ENTRY_BYTES + metrics.key_bytes
        )
        if size_bound <= broadcast_limit:
            break
    return ShapeIndex(
        polygons,
        trapezoids,
        metrics.fingerprint,
        key,
        grid,
        size_bound,
        broadcast_limit,
    )


def _choose_grid(metrics: Row, max_entries: int) -> Grid:
    """Choose the finest grid that fits within `max_entries`, with cells matching the mean trapezoid's aspect ratio."""
    base_columns = _safe_divide(
        metrics.x_high - metrics.x_low, metrics.width / metrics.pieces
    )
    base_rows = _safe_divide(
        metrics.y_high - metrics.y_low, metrics.height / metrics.pieces
    )
    scale = 4.0
    while True:
        columns, rows = (
            int(min(max(scale * n, 1), _MAX_CELLS_ACROSS))
            for n in (base_columns, base_rows)
        )
        grid = Grid(
            metrics.x_low, metrics.x_high, metrics.y_low, metrics.y_high, columns, rows
        )
        if columns == rows == 1 or _max_index_entries(metrics, grid) <= max_entries:
            return grid
        scale *= 0.8


def _max_index_entries(metrics: Row, grid: Grid) -> float:
    """Return an upper bound on index entries. A trapezoid of w by h cells overlaps at most (w + 2)(h + 2) cells."""
    x_scale = _safe_divide(grid.columns, grid.x_high - grid.x_low)
    y_scale = _safe_divide(grid.rows, grid.y_high - grid.y_low)
    return (
        metrics.area * x_scale * y_scale
        + 2 * (metrics.width * x_scale + metrics.height * y_scale)
        + 4 * metrics.pieces
    )


def _between_sql(value: str, low: float, high: float) -> str:
    return f"{value} >= double('{low}') AND {value} <= double('{high}')"


def _cell_index_sql(value: str, low: float, high: float, n_cells: int) -> str:
    return f"least(floor(({value} - double('{low}')) * {_safe_divide(n_cells, high - low)}D), {n_cells - 1})"


def _safe_divide(numerator: float, denominator: float) -> float:
    """Return the quotient, or 0 if it is undefined, as for shapes with zero width or height."""
    quotient = numerator / denominator if denominator > 0 else 0.0
    return quotient if math.isfinite(quotient) else 0.0
