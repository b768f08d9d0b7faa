"""Decompose shapes into disjoint trapezoids.

A point-in-polygon test needs a loop, and Spark evaluates loops over arrays in interpreted mode. A
point-in-trapezoid test is four comparisons on flat columns, which supports codegen. Each shape is therefore
decomposed once, into about one trapezoid per vertex, and everything downstream is plain SQL.

A trapezoid contains the points with `y_low <= y < y_high` that lie on or between its `left` and `right`
lines. Every point of a shape, including its boundary, falls in exactly one of the shape's trapezoids.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.tasks import register_module_by_value

register_module_by_value(__name__)

LINE_FIELDS = ("x", "y", "dx", "dy")
FIELDS = (
    "y_low",
    "y_high",
    *(f"{side}_{field}" for side in ("left", "right") for field in LINE_FIELDS),
)

Rings = list[list[list[float]]]


def decompose_polygons(polygons: DataFrame, key: str) -> DataFrame:
    """Decompose valid polygons (`key`, `rings`) into trapezoids, unioning polygons that share a key.

    Each output row has `key`, `FIELDS` and the trapezoid's horizontal bounds, `x_low` and `x_high`.
    """
    struct_fields = ", ".join(f"{field}: double" for field in FIELDS)
    decompose_udf = F.arrow_udf(_decompose_shapes, f"array<struct<{struct_fields}>>")
    return (
        polygons.groupBy(key)
        .agg(F.sort_array(F.collect_set("rings")).alias("polygons"))
        .select(key, F.inline(decompose_udf("polygons")))
        .selectExpr(
            "*",
            f"least({x_at('left', 'y_low')}, {x_at('left', 'y_high')}) AS x_low",
            f"greatest({x_at('right', 'y_low')}, {x_at('right', 'y_high')}) AS x_high",
        )
    )


def x_at(line: str, y: str) -> str:
    """Return SQL for the x coordinate of a trapezoid side at `y`, using the same arithmetic as `_Edge.x_at`."""
    return f"({line}_x + ({y} - {line}_y) * {line}_dx / {line}_dy)"


def holds(x: str, y: str) -> str:
    """Return a SQL predicate that tests whether a trapezoid contains a point."""
    return f"{y} >= y_low AND {y} < y_high AND {x} >= {x_at('left', y)} AND {x} <= {x_at('right', y)}"


class _Edge(NamedTuple):
    """An edge with `y1 < y2`. Shapes that share it compute identical x values, leaving no gap between them."""

    x1: float
    y1: float
    x2: float
    y2: float
    polygon: int

    def x_at(self, y: float) -> float:
        return (
            self.x2
            if y == self.y2
            else self.x1 + (y - self.y1) * (self.x2 - self.x1) / (self.y2 - self.y1)
        )

    def line(self) -> tuple[float, float, float, float]:
        return self.x1, self.y1, self.x2 - self.x1, self.y2 - self.y1


# The interior region between a left and a right edge.
_Span = tuple[_Edge, _Edge]


class _Interval(NamedTuple):
    """A covered x interval on the sweep line: a span's cross-section, or a horizontal edge (`span` is None)."""

    start: float
    end: float
    span: _Span | None


class _BandEdge(NamedTuple):
    """An edge with its x coordinates at the bottom and top of a horizontal band."""

    x_bottom: float
    x_top: float
    edge: _Edge


def _decompose_shapes(shapes: pa.Array) -> pa.Array:
    trapezoid_type = pa.struct([(field, pa.float64()) for field in FIELDS])
    return pa.array(
        [decompose_shape(polygons) for polygons in shapes.to_pylist()],
        pa.list_(trapezoid_type),
    )


def decompose_shape(polygons: Iterable[Rings]) -> list[tuple[float, ...]]:
    """Decompose one shape into trapezoids (tuples of `FIELDS`) with a bottom-to-top sweep line.

    Between consecutive events, the shape is a sequence of spans. A span stays open until it ends or touches
    another span or a horizontal edge. The covered interval at that event becomes the base of the next span
    if their bounds match. Otherwise it is emitted as a separate trapezoid, one ULP high.
    """
    edges_by_start_y, horizontal_edges = _edges_by_height(polygons)
    trapezoids, open_spans = [], {}
    for y, spans_above in _sweep(
        edges_by_start_y, sorted({*edges_by_start_y, *horizontal_edges})
    ):
        y_plus_ulp = math.nextafter(y, math.inf)
        intervals = [
            _Interval(*sorted(edge.x_at(y) for edge in span), span)
            for span in open_spans.keys() | spans_above
        ]
        for start, end, members in _group_touching_intervals(
            intervals + horizontal_edges[y]
        ):
            spans = [member.span for member in members]
            if len(spans) == 1 and spans[0] in open_spans and spans[0] in spans_above:
                continue
            successor = next(
                (
                    m.span
                    for m in members
                    if m.span in spans_above and (m.start, m.end) == (start, end)
                ),
                None,
            )
            if successor is None:
                trapezoids.append((y, y_plus_ulp, start, y, 0.0, 1.0, end, y, 0.0, 1.0))
            for span in spans:
                if span in open_spans:
                    trapezoids.append(
                        (open_spans.pop(span), y, *span[0].line(), *span[1].line())
                    )
                if span in spans_above:
                    open_spans[span] = y if span == successor else y_plus_ulp
    return trapezoids


def _edges_by_height(
    polygons: Iterable[Rings],
) -> tuple[dict[float, list[_Edge]], dict[float, list[_Interval]]]:
    """Return two mappings keyed by vertex y: the upward edges starting at that y, and the horizontal edges on it."""
    edges_by_start_y = defaultdict(list)
    horizontal_edges = defaultdict(list)
    for polygon_index, rings in enumerate(polygons):
        for ring in rings:
            for endpoints in pairwise(ring):
                (y1, x1), (y2, x2) = sorted(
                    (vertex[1], vertex[0]) for vertex in endpoints
                )
                if y1 < y2:
                    edges_by_start_y[y1].append(_Edge(x1, y1, x2, y2, polygon_index))
                    edges_by_start_y.setdefault(y2, [])
                else:
                    horizontal_edges[y1].append(_Interval(x1, x2, None))
    return edges_by_start_y, horizontal_edges


def _sweep(
    edges_by_start_y: dict[float, list[_Edge]], heights: list[float]
) -> Iterator[tuple[float, set[_Span]]]:
    """Yield the y of each sweep event (a vertex or edge crossing) with the spans immediately above it."""
    event_stack, active_edges = heights[::-1], []
    while event_stack:
        y = event_stack.pop()
        active_edges = [
            edge for edge in active_edges if edge.y2 > y
        ] + edges_by_start_y[y]
        band_edges = []
        while active_edges:
            band_edges = [
                _BandEdge(edge.x_at(y), edge.x_at(event_stack[-1]), edge)
                for edge in active_edges
            ]
            band_edges.sort(key=lambda band_edge: band_edge.x_bottom + band_edge.x_top)
            crossing_y = min(
                _find_crossing_heights(band_edges, y, event_stack[-1]), default=None
            )
            if crossing_y is None:
                break
            event_stack.append(crossing_y)
        yield y, _covered_spans(band_edges)


def _find_crossing_heights(
    band_edges: list[_BandEdge], bottom: float, top: float
) -> Iterator[float]:
    """Yield each y where adjacent edges cross. Exact arithmetic keeps a point at a crossing on the sweep line."""
    for a, b in pairwise(band_edges):
        if b.x_bottom < a.x_bottom or b.x_top < a.x_top:
            (ax, ay, adx, ady), (bx, by, bdx, bdy) = (
                map(Fraction, band_edge.edge.line()) for band_edge in (a, b)
            )
            if slope_diff := adx / ady - bdx / bdy:
                y = (bx - ax + ay * adx / ady - by * bdx / bdy) / slope_diff
                if bottom < y < top and float(y) not in (bottom, top):
                    yield float(y)


def _covered_spans(band_edges: list[_BandEdge]) -> set[_Span]:
    """Return the spans inside any polygon, scanning edges left to right with the even-odd rule."""
    spans, open_polygons = [], set()
    for prev, curr in pairwise([None, *band_edges]):
        is_coincident = (
            prev
            and _is_close(prev.x_bottom, curr.x_bottom)
            and _is_close(prev.x_top, curr.x_top)
        )
        left = spans.pop()[0] if open_polygons or is_coincident else curr.edge
        spans.append((left, curr.edge))
        open_polygons ^= {curr.edge.polygon}
    return set(spans)


def _group_touching_intervals(
    intervals: list[_Interval],
) -> Iterator[tuple[float, float, list[_Interval]]]:
    """Yield the start, end and members of each group of overlapping or touching intervals."""
    members, end = [], -math.inf
    for interval in sorted(intervals, key=lambda interval: interval.start):
        if members and interval.start > end and not _is_close(interval.start, end):
            yield members[0].start, end, members
            members = []
        members.append(interval)
        end = max(end, interval.end)
    if members:
        yield members[0].start, end, members


def _is_close(a: float, b: float) -> bool:
    """Return whether two coordinates are equal within floating-point tolerance."""
    return abs(a - b) < 2e-13
