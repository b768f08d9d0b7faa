"""Check polygon gap detection against hand-computed shapes and a grid flood fill."""

import math
import random

import pytest

from ridegauge.operators.gaps import find_gaps
from ridegauge.operators.zones import parse_zone_polygons
from tests import brute_force
from tests.compare import assert_rows
from tests.rows import box, make_df, wkt


def gaps_between(spark, polygons: list[list], **kwargs):
    lines_df = make_df(
        spark,
        "line_no wkt",
        [(line_no, wkt(*rings)) for line_no, rings in enumerate(polygons, 1)],
    )
    return find_gaps(parse_zone_polygons(lines_df), **kwargs)


def test_find_gaps_handles_holes_islands_crossing_edges_and_open_regions(spark):
    polygon_with_hole = [box(0, 0, 10, 10), box(2, 2, 8, 8)]
    island = [box(4, 4, 5, 5)]
    # Two diagonal bars cross above a horizontal base to enclose a gap. Without the base, they enclose nothing.
    bars = [
        [[[20, 0], [21, 0], [27, 8], [26, 8], [20, 0]]],
        [[[27, 0], [28, 0], [22, 8], [21, 8], [27, 0]]],
    ]
    open_bars = [[[[x + 20, y] for x, y in rings[0]]] for rings in bars]
    gaps_df = gaps_between(
        spark,
        [polygon_with_hole, island, island, *bars, [box(20, -1, 28, 0)], *open_bars],
    )
    assert_rows(
        gaps_df,
        [
            (1, 35.0, 28.0, 4 * math.pi * 35 / 28**2, 2.0, 8.0, 2.0, 8.0, [1, 2, 3]),
            (2, 12.0, 16.0, 4 * math.pi * 12 / 16**2, 21.0, 27.0, 0.0, 4.0, [4, 5, 6]),
        ],
    )


@pytest.mark.parametrize("angle", [0.0, 0.4])
def test_grid_gaps_match_enclosed_components_of_missing_cells(spark, angle):
    rng = random.Random(9)
    cells = [(x, y) for x in range(14) for y in range(14) if rng.random() < 0.62]
    missing = {(x, y) for x in range(-1, 15) for y in range(-1, 15)} - set(cells)

    def get_neighbourhood(x: int, y: int) -> list[tuple[int, int]]:
        return [(x, y), (x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)]

    def rotate(x: int, y: int) -> list[float]:
        return [
            x * math.cos(angle) - y * math.sin(angle),
            x * math.sin(angle) + y * math.cos(angle),
        ]

    expected = []
    for component in brute_force.groups(
        [
            (cell, other)
            for cell in missing
            for other in get_neighbourhood(*cell)
            if other in missing
        ]
    ):
        if (-1, -1) not in component:
            boundary_line_nos = [
                cells.index(other) + 1
                for cell in component
                for other in get_neighbourhood(*cell)
                if other not in missing
            ]
            expected.append(
                (
                    str(sorted(set(boundary_line_nos))),
                    float(len(component)),
                    float(len(boundary_line_nos)),
                )
            )
    polygons = [
        [[rotate(*vertex) for vertex in box(x, y, x + 1, y + 1)]] for x, y in cells
    ]
    gaps_df = gaps_between(spark, polygons, band_edges=60).selectExpr(
        "string(line_nos)", "area", "perimeter"
    )
    assert len(expected) > 10
    assert_rows(gaps_df, expected)
