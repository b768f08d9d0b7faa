"""Column expressions for planar polygons stored as nested arrays.

*Rings* are GeoJSON coordinates, `array<array<array<double>>>`: closed rings of [x, y] vertices, with the
exterior ring first, followed by any holes.

Arguments are column names or SQL fragments because nested lambdas are more readable in SQL than in Python.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridegauge.functions.numbers import DECIMAL

RINGS_TYPE = "array<array<array<double>>>"

# WKT polygon patterns. The quantifiers are possessive so that long rings do not overflow the regex stack.
_VERTEX = rf" *+{DECIMAL} ++{DECIMAL} *+"
_RING = rf" *+\({_VERTEX}(?:,{_VERTEX})*+\) *+"
_POLYGON = rf"\A *+(?i:POLYGON) *+\({_RING}(?:,{_RING})*+\) *+\z"


def parse_wkt_rings(wkt: str) -> Column:
    """Parse `POLYGON((x y, ...), ...)` WKT into rings, or return null for other text. See also `is_valid_polygon`."""
    return F.expr(rf"""CASE WHEN {wkt} RLIKE r'{_POLYGON}' THEN
               transform(regexp_extract_all({wkt}, r'\(([^()]*)\)', 1), ring ->
                 transform(split(ring, ','), vertex -> CAST(split(trim(vertex), ' +') AS array<double>)))
             END""")


def rings_to_wkt(rings: str) -> Column:
    """Serialize rings to WKT that round-trips losslessly through `parse_wkt_rings`."""
    ring_sql = "concat('(', array_join(transform(ring, v -> array_join(slice(v, 1, 2), ' ')), ',', '?'), ')')"
    return F.expr(
        f"concat('POLYGON(', array_join(transform({rings}, ring -> {ring_sql}), ',', '?'), ')')"
    )


def is_valid_polygon(rings: str) -> Column:
    """Check that the polygon has rings and that each is closed with at least four finite vertices. Never null."""
    return F.expr(f"""(size({rings}) > 0 AND forall({rings}, ring ->
               size(ring) >= 4 AND get(ring, 0) = get(ring, size(ring) - 1)
               AND forall(ring, v -> abs(get(v, 0)) < double('inf') AND abs(get(v, 1)) < double('inf')))
            ) IS TRUE""")


def polygon_edges(rings: str) -> Column:
    """Return the edges of a valid polygon, including its holes, as `array<struct<x1, y1, x2, y2>>`."""
    return F.expr(_edges_sql(rings))


def covers(rings: str, longitude: float, latitude: float) -> Column:
    """Check whether a polygon is valid and covers a point, boundary included. Use a `ShapeIndex` for many points.

    A bounding box check eliminates most polygons. The rest are tested by ray casting, counting edge crossings
    to the right of the point. Intersections are interpolated from each edge's lower endpoint to match the index.
    """
    x = f"double('{longitude}')"
    y = f"double('{latitude}')"
    bbox_predicates = [
        f"get(v, {axis}) {op} {value}"
        for axis, value in enumerate((x, y))
        for op in ("<=", ">=")
    ]
    in_bbox = " AND ".join(
        f"exists({rings}, ring -> exists(ring, v -> {predicate}))"
        for predicate in bbox_predicates
    )
    edges_at_y = f"filter({_edges_sql(rings)}, e -> least(e.y1, e.y2) <= {y} AND {y} <= greatest(e.y1, e.y2))"
    crossing_x = f"""CASE WHEN e.y1 = e.y2 THEN greatest(least(e.x1, e.x2), least(greatest(e.x1, e.x2), {x}))
                   WHEN e.y1 = {y} THEN e.x1
                   WHEN e.y2 = {y} THEN e.x2
                   WHEN e.y1 < e.y2 THEN e.x1 + ({y} - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
                   ELSE e.x2 + ({y} - e.y2) * (e.x1 - e.x2) / (e.y1 - e.y2) END"""
    is_inside = f"""exists({edges_at_y}, e -> {crossing_x} = {x})
                    OR size(filter({edges_at_y}, e -> (e.y1 > {y}) != (e.y2 > {y}) AND {crossing_x} > {x})) % 2 = 1"""
    return F.when(
        F.expr(in_bbox) & is_valid_polygon(rings), F.expr(is_inside)
    ).otherwise(False)


def bounding_box(rings: str) -> Column:
    """Return the bounding box of a valid polygon as `struct<xmin, xmax, ymin, ymax>`."""
    xs, ys = (f"transform(flatten({rings}), v -> v[{axis}])" for axis in (0, 1))
    return F.expr(f"""named_struct('xmin', array_min({xs}), 'xmax', array_max({xs}),
                         'ymin', array_min({ys}), 'ymax', array_max({ys}))""")


def vertex_count(rings: str) -> Column:
    """Count the vertices across all rings, including closing vertices."""
    return F.array_size(F.flatten(rings))


def shape_id(rings: str) -> Column:
    """Return a 64-bit hash of a polygon's vertices and ring sizes, used to avoid shuffling the full polygon."""
    return F.expr(f"xxhash64({rings}, transform({rings}, ring -> size(ring)))").alias(
        "shape_id"
    )


def distance_to_edge(x: str, y: str) -> Column:
    """Return the planar distance from a point to the edge defined by the columns `x1`, `y1`, `x2` and `y2`."""
    dx = "(x2 - x1)"
    dy = "(y2 - y1)"
    px = f"({x} - x1)"
    py = f"({y} - y1)"
    edge_fraction = f"least(1D, greatest(0D, try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy})))"
    return F.expr(
        f"hypot({px} - {edge_fraction} * {dx}, {py} - {edge_fraction} * {dy})"
    )


def _edges_sql(rings: str) -> str:
    return f"""flatten(transform({rings}, ring ->
                 zip_with(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1), (a, b) ->
                   named_struct('x1', a[0], 'y1', a[1], 'x2', b[0], 'y2', b[1]))))"""
