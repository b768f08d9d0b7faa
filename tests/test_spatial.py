"""Tests for zones, the point-in-polygon join, and the metrics derived from them."""

import math
import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridegauge.functions import geometry
from ridegauge.operators import zoning
from ridegauge.operators.attempts import side_points
from ridegauge.operators.rates import (
    TICK_KEYS,
    compute_entity_rates,
    compute_tick_rates,
)
from ridegauge.operators.trapezoids import decompose_shape
from ridegauge.operators.zones import (
    parse_draft_zones,
    index_zones,
    parse_zone_polygons,
)
from ridegauge.plans.inputs import Inputs
from ridegauge.plans.zoning import zone_overlap_audit
from ridegauge.sources.topic import FolderTopic
from ridegauge.streaming.topic_rates import BatchRates
from tests import brute_force
from tests.compare import assert_rows
from tests.rows import (
    T0,
    make_attempt,
    box,
    append_input_rows,
    make_df,
    epoch_to_datetime,
    to_csv_line,
    table,
    wkt,
)

# Four zones, followed by their shared vertex, an interior point, two outer vertices, and a point outside all zones.
QUADRANTS = [
    (name, f"POLYGON(({ring}))")
    for name, ring in [
        (
            "NW",
            "48.961241 2.113474,49.109925 2.335517,48.882609 2.336188,48.844305 2.033190,48.961241 2.113474",
        ),
        (
            "NE",
            "49.109925 2.335517,49.094375 2.670597,48.845178 2.865739,48.882609 2.336188,49.109925 2.335517",
        ),
        (
            "SW",
            "48.844305 2.033190,48.882609 2.336188,48.736498 2.333281,48.675603 2.014737,48.844305 2.033190",
        ),
        (
            "SE",
            "48.882609 2.336188,48.845178 2.865739,48.628262 2.767022,48.736498 2.333281,48.882609 2.336188",
        ),
    ]
]
CENTRE = (48.882609, 2.336188)
IN_NW = (48.915516, 2.241223)
NE_CORNER = (49.094375, 2.670597)
NW_CORNER = (48.961241, 2.113474)
OUTSIDE_POINT = (45.506651, -73.5643)
SEVEN_ATTEMPTS = [
    make_attempt("r1", "d1", True, pickup=IN_NW),
    make_attempt("r2", "d2", False, pickup=IN_NW),
    make_attempt("r3", "d3", True, pickup=NE_CORNER),
    make_attempt("r4", "d4", False, pickup=NE_CORNER),
    make_attempt("r3", "d3", True, pickup=NE_CORNER, car=NW_CORNER),
    make_attempt("r4", "d4", True, pickup=NE_CORNER, car=NW_CORNER),
    make_attempt("r4", "d4", False, pickup=OUTSIDE_POINT),
]
EXPECTED_RATES = [
    ("driver", "NE", T0, 1, 2, 0.5),
    ("driver", "NW", T0, 3, 4, 0.75),
    ("request", "NE", T0, 3, 4, 0.75),
    ("request", "NW", T0, 1, 2, 0.5),
]

_vertices = st.lists(st.integers(0, 6).map(float), min_size=2, max_size=2)
_rings = st.lists(_vertices, min_size=3, max_size=7).map(lambda ring: [*ring, ring[0]])


def count_containing_trapezoids(trapezoids: list[tuple], x: float, y: float) -> int:
    return sum(
        y_min <= y < y_max
        and lx + (y - ly) * ldx / ldy <= x <= rx + (y - ry) * rdx / rdy
        for y_min, y_max, lx, ly, ldx, ldy, rx, ry, rdx, rdy in trapezoids
    )


def random_polygon(rng: random.Random, x: float, y: float, size: float) -> list:
    """Generate a polygon with one or two random rings, which may self-intersect or cross each other."""
    rings = [
        [
            [round(x + size * rng.random(), 6), round(y + size * rng.random(), 6)]
            for _ in range(rng.randint(3, 8))
        ]
        for _ in range(rng.randint(1, 2))
    ]
    return [[*ring, ring[0]] for ring in rings]


@settings(max_examples=250)
@given(st.lists(st.lists(_rings, min_size=1, max_size=2), min_size=1, max_size=3))
def test_trapezoids_contain_each_covered_point_exactly_once(polygons):
    trapezoids = decompose_shape(polygons)
    for x, y in [(i / 2, j / 2) for i in range(-1, 14) for j in range(-1, 14)]:
        assert count_containing_trapezoids(trapezoids, x, y) == any(
            brute_force.covers(rings, x, y) for rings in polygons
        ), (x, y)


def test_trapezoid_count_is_linear_in_vertex_count_for_jagged_ring():
    vertices = [
        [(1 + i % 2) * trig_fn(i * math.tau / 600) for trig_fn in (math.cos, math.sin)]
        for i in range(600)
    ]
    assert len(decompose_shape([[[*vertices, vertices[0]]]])) <= 3 * len(vertices)


def test_rates_include_points_on_vertices_and_exclude_points_outside_zones(spark):
    located = index_zones(table(spark, "zones", QUADRANTS)).locate(
        side_points(table(spark, "attempts", SEVEN_ATTEMPTS))
    )
    assert sorted(compute_tick_rates(located).collect()) == EXPECTED_RATES
    assert [
        row.rate for row in sorted(compute_entity_rates(located, *TICK_KEYS).collect())
    ] == [0.5, 0.75, 1.0, 0.5]


def test_rates_from_topic_match_rates_from_attempts_table(spark, tmp_path):
    records = [
        ("matching-data", 0, offset, epoch_to_datetime(T0), to_csv_line(row))
        for offset, row in enumerate(SEVEN_ATTEMPTS)
    ]
    append_input_rows(tmp_path, "topic_records", records)
    topic = FolderTopic(spark, f"{tmp_path}/topic_records.parquet")
    zones = index_zones(table(spark, "zones", QUADRANTS))
    assert (
        sorted(
            BatchRates(topic, zones, f"{tmp_path}/out")
            .catch_up()
            .drop("batch_start")
            .collect()
        )
        == EXPECTED_RATES
    )


@pytest.mark.parametrize(
    "point", [(3.0, 3.0), (2.5, 3.0), (1.5, 4.5), (0.0, 6.0), (math.nan, 3.0)]
)
def test_unindexed_point_in_polygon_matches_brute_force(spark, point):
    rng = random.Random(11)
    rings = [
        [[float(rng.randrange(7)) for _ in "xy"] for _ in range(rng.randint(3, 6))]
        for _ in range(600)
    ]
    polygons = [
        [[*ring, ring[0]] for ring in rings[i : i + 1 + i % 2]] for i in range(600)
    ]
    matched_df = make_df(spark, "id rings", enumerate(polygons)).filter(
        geometry.covers("rings", *point)
    )
    expected = [
        (i,)
        for i, poly in enumerate(polygons)
        if math.isfinite(point[0]) and brute_force.covers(poly, *point)
    ]
    assert_rows(matched_df.select("id"), expected)


def test_shared_vertex_matches_all_zones_and_non_finite_point_matches_none(spark):
    points = [
        (1, *CENTRE),
        (2, *IN_NW[::-1]),
        (3, math.nan, 2.3),
        (4, 48.9, math.inf),
        (5, None, None),
    ]
    zones = index_zones(table(spark, "zones", QUADRANTS))
    located = zones.locate(
        make_df(spark, "id longitude latitude", points), keep_uncovered=True
    )
    expected = [
        *[(1, name) for name, _ in QUADRANTS],
        *[(i, None) for i in (2, 3, 4, 5)],
    ]
    assert_rows(located.select("id", "zone_name"), expected)


@pytest.mark.parametrize(
    ("broadcast_limit", "join"),
    [(1 << 30, "BroadcastHashJoin"), (1000, "SortMergeJoin")],
)
def test_spatial_join_is_exact_above_and_below_broadcast_limit(
    spark, broadcast_limit, join
):
    rng = random.Random(2)
    polygons = [
        (f"z{i % 25}", random_polygon(rng, rng.random(), rng.random() - 38, 0.3))
        for i in range(30)
    ]
    polygons += [
        ("outsized", [box(-170.0, -80.0, 170.0, 80.0)]),
        ("dot", [[[0.5, -37.5]] * 4]),
    ]
    points = {(rng.uniform(0, 1.3), rng.uniform(-38, -36.7)) for _ in range(150)}
    points |= {tuple(vertex) for _, rings in polygons for vertex in rings[0]}
    zones = index_zones(
        table(spark, "zones", [(name, wkt(*rings)) for name, rings in polygons]),
        broadcast_limit,
    )
    located = zones.locate(make_df(spark, "longitude latitude", points))
    assert_rows(
        located,
        {
            (*pt, name)
            for pt in points
            for name, rings in polygons
            if brute_force.covers(rings, *pt)
        },
    )
    assert join in located._jdf.queryExecution().executedPlan().toString()
    assert zones.size_bound >= 100 * zones.grid.spread(zones.pieces).count()


def test_extreme_coordinates_do_not_affect_other_zones(spark):
    zones = [
        ("huge", wkt(box(1e300, 1e300, 1.7e308, 1.7e308))),
        ("far", wkt(box(-1.7e308, 5, -1e308, 6))),
    ]
    index = index_zones(table(spark, "zones", [*zones, ("unit", wkt(box(0, 0, 1, 1)))]))
    assert_rows(
        index.locate(make_df(spark, "longitude latitude", [(1.0, 0.5), (2.0, 0.5)])),
        [(1.0, 0.5, "unit")],
    )


def test_nearest_zone_is_found_at_any_distance(spark):
    zones = [
        ("b", wkt(box(0, 0, 1, 1))),
        ("a", wkt(box(2, 0, 3, 1))),
        ("ring", wkt(box(0, 2, 9, 9), box(3, 3, 8, 8))),
    ]
    expected = [
        (1.5, 0.5, "a", 0.5),
        (1.001, 0.5, "b", 0.001),
        (5.0, 7.0, "ring", 1.0),
        (-3e6, -4e6, "b", 5e6),
    ]
    points = make_df(spark, "longitude latitude", [row[:2] for row in expected])
    nearest = zoning.find_nearest_zones(
        points, parse_zone_polygons(table(spark, "zones", zones))
    )
    assert_rows(
        nearest.select("longitude", "latitude", "nearest_zone", "distance_deg"),
        expected,
    )


def test_overlaps_match_brute_force(spark):
    rng = random.Random(3)
    shapes = [
        random_polygon(rng, rng.random(), rng.random() - 38, 0.5) for _ in range(14)
    ]
    polygon_with_hole = [box(5, 5, 9, 9), box(6, 6, 8, 8)]
    shapes += [
        shapes[0],
        polygon_with_hole,
        polygon_with_hole[1:],
        [box(9, 5, 10, 9)],
        [box(5, 5, 7, 7)[::-1]],
    ]
    lines = table(
        spark,
        "zone_file",
        [(i, f"{wkt(*rings)}|z{i}") for i, rings in enumerate(shapes)],
    )
    areas = {
        (a, b): brute_force.intersection_area(shapes[a], shapes[b])
        for a, b in combinations(range(len(shapes)), 2)
    }
    expected = [
        (a, b, f"z{a}", f"z{b}", area) for (a, b), area in areas.items() if area > 1e-9
    ]
    assert_rows(
        zoning.find_overlaps(parse_zone_polygons(parse_draft_zones(lines))), expected
    )


def test_sample_zone_file_overlap_areas_match_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    polygons = parse_zone_polygons(
        parse_draft_zones(Inputs(spark, data_dir).table("zone_file"))
    )
    rings = dict(
        polygons.filter("size(flatten(rings)) < 100")
        .select("line_no", "rings")
        .collect()
    )
    overlaps = [
        row
        for row in zone_overlap_audit(spark, data_dir).collect()
        if {row.line_a, row.line_b} <= rings.keys()
    ]
    assert len(overlaps) > 100
    for row in overlaps:
        assert row.overlap_area == pytest.approx(
            brute_force.intersection_area(rings[row.line_a], rings[row.line_b]), 1e-7, 0
        )
