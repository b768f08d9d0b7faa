"""Check connected components, random walks, bipartite matching and radius searches against brute-force results."""

import random
from collections import defaultdict

import numpy as np
import pytest

from ridegauge.operators.components import connected_components
from ridegauge.operators.hotspots import find_hotspots
from ridegauge.operators.matching import compute_maximum_matching_sizes
from ridegauge.operators.missed_supply import find_missed_supply
from ridegauge.operators.random_walk import compute_stationary_distribution
from ridegauge.plans.audits import matching_headroom
from ridegauge.plans.inputs import Inputs
from tests import brute_force
from tests.compare import assert_rows
from tests.rows import T0, make_attempt, make_df, table


def test_connected_components_handles_long_chains(spark):
    rng = random.Random(7)
    chain = [(i, i + 1) for i in range(200) if i != 150]
    graphs = {"chain": chain, "random": [rng.sample(range(150), 2) for _ in range(90)]}
    edges_df = make_df(
        spark,
        "graph node other",
        [(name, *edge) for name, edges in graphs.items() for edge in edges * 2],
    )
    members = defaultdict(set)
    for graph, node, component in connected_components(edges_df, "graph").collect():
        members[graph, component].add(node)
    for name, edges in graphs.items():
        assert {
            frozenset(nodes) for (graph, _), nodes in members.items() if graph == name
        } == brute_force.groups(edges)
    assert all(component in nodes for (_, component), nodes in members.items())


@pytest.mark.parametrize("damping", [0.85, 0.25])
def test_stationary_distribution_matches_transition_matrix_power(spark, damping):
    edges = [
        (0, 1, 3),
        (0, 2, 1),
        (1, 0, 1),
        (2, 3, 5),
        (4, 0, 2),
        (4, 3, 2),
        (5, 6, 1),
        (6, 5, 1),
    ]
    weights = np.zeros((7, 7))
    for origin, destination, weight in edges:
        weights[origin, destination] = weight
    weights[3] = 1
    transition_matrix = (
        damping * weights / weights.sum(axis=1, keepdims=True) + (1 - damping) / 7
    )
    distribution_df = compute_stationary_distribution(
        make_df(spark, "origin destination weight", edges), damping
    )
    assert_rows(
        distribution_df,
        enumerate(np.linalg.matrix_power(transition_matrix, 1000)[0].tolist()),
    )


def test_matchings_are_maximum(spark):
    rng = random.Random(8)
    runs = {
        f"random {n}": {
            (str(rng.randrange(n)), str(rng.randrange(n))) for _ in range(2 * n)
        }
        for n in range(1, 60)
    }
    runs["ladder"] = {(str(i), str(i + step)) for i in range(6) for step in (0, 1)} - {
        ("5", "6")
    }
    runs["star"] = {("", str(i)) for i in range(20)} | {(str(i), "") for i in range(20)}
    rows = [(run, T0, *pair) for run, pairs in runs.items() for pair in pairs]
    sizes_df = compute_maximum_matching_sizes(
        make_df(spark, "matching_id computed_at request_id driver_id", rows)
    )
    assert_rows(
        sizes_df,
        [(run, T0, brute_force.maximum_matching(pairs)) for run, pairs in runs.items()],
    )


def test_maximum_matching_is_exact_for_balanced_run_with_over_a_million_pairs(spark):
    # A planted permutation matches the first n requests; the remaining 1,000 compete for 10 additional drivers.
    n = 200_000
    driver_expr = f"if(r >= {n}, {n} + (r + k) % 10, if(k = 0, r * 7 % {n}, pmod(hash(r, k), {n + 10})))"
    pairs_df = spark.range(6 * (n + 1000)).selectExpr("id DIV 6 AS r", "id % 6 AS k")
    pairs_df = pairs_df.selectExpr(
        "'m'", "0L", "string(r)", f"string({driver_expr})"
    ).distinct()
    sizes_df = compute_maximum_matching_sizes(
        pairs_df.toDF("matching_id", "computed_at", "request_id", "driver_id")
    )
    assert_rows(sizes_df, [("m", 0, n + 10)])


def test_headroom_matches_a_brute_force_search(spark, odd_dir):
    runs = defaultdict(list)
    for row in Inputs(spark, odd_dir).attempts().collect():
        runs[row.matching_id, row.computed_at].append(row)

    def is_feasible(row) -> bool:
        points = (row.request_longitude, row.request_latitude), (
            row.driver_longitude,
            row.driver_latitude,
        )
        return row.is_match or brute_force.metres(*points) <= 1000

    expected = [
        (
            *run,
            len({row.request_id for row in rows}),
            len({row.request_id for row in rows if row.is_match}),
            brute_force.maximum_matching(
                {(row.request_id, row.driver_id) for row in rows if is_feasible(row)}
            ),
        )
        for run, rows in runs.items()
    ]
    assert_rows(matching_headroom(spark, odd_dir), expected)


def generate_clustered_points(rng: random.Random) -> list[tuple[float, float]]:
    """Generate dense clusters about one search radius apart, plus random, duplicate, antimeridian and polar points."""
    points = [(rng.uniform(0, 0.06), rng.uniform(-38, -37.96)) for _ in range(100)]
    for gap in range(12):
        for side in (0, 1):
            min_lat = -37.9 + side * (0.0036 + 0.00004 * gap)
            points += [
                (0.02 * gap + rng.uniform(0, 0.0004), min_lat + rng.uniform(0, 0.0003))
                for _ in range(20)
            ]
    antimeridian_points = [(179.999, 0.0), (-179.999, 0.0), (180.0, 0.001)]
    polar_points = [(x, 90.0) for x in range(5)]
    return [*points, *[(5.0, 5.0)] * 30, *antimeridian_points, *polar_points]


@pytest.mark.parametrize("crowded", [1000, 3])
def test_hotspots_match_a_brute_force_search(spark, crowded):
    points = {
        f"r{i}": point
        for i, point in enumerate(generate_clustered_points(random.Random(9)))
    }
    neighbours = {
        a: {b for b in points if brute_force.metres(points[a], points[b]) <= 400}
        for a in points
    }
    core_ids = {a for a in points if len(neighbours[a]) >= 3}
    labels = {
        a: min(cluster)
        for cluster in brute_force.groups(
            [tuple(neighbours[a] & core_ids) for a in core_ids]
        )
        for a in cluster
    }
    roles = {
        a: (
            "core"
            if a in core_ids
            else "border" if neighbours[a] & core_ids else "noise"
        )
        for a in points
    }
    expected = [
        (a, roles[a], min(map(labels.get, neighbours[a] & core_ids), default=None))
        for a in points
    ]
    attempts_df = table(
        spark,
        "attempts",
        [
            make_attempt(request_id, pickup=point)
            for request_id, point in points.items()
        ],
    )
    assert_rows(find_hotspots(attempts_df, crowded=crowded).drop("night"), expected)


@pytest.mark.parametrize("crowded", [1000, 3])
def test_missed_supply_matches_a_brute_force_search(spark, crowded):
    rng, rows = random.Random(10), []
    for x, y in generate_clustered_points(rng):
        ts, driver_point = T0 + rng.choice([0, 0, 0, 60, 61, 130]), (
            x + rng.gauss(0, 0.003),
            y,
        )
        rows.append(
            make_attempt(
                f"r{len(rows)}",
                f"d{rng.randrange(150)}",
                rng.random() < 0.1,
                ts,
                (x, y),
                driver_point,
            )
        )
    matched_drivers = {(row[4], row[8]) for row in rows if row[7]}
    idle_drivers = [
        (row[4], row[8], (row[6], row[5]))
        for row in rows
        if (row[4], row[8]) not in matched_drivers
    ]
    expected = []
    for _, request_id, y, x, *_, is_match, last_at, _ in rows:
        distances = [
            (brute_force.metres((x, y), driver_point), driver_id)
            for driver_id, ts, driver_point in idle_drivers
            if abs(ts - last_at) <= 60
        ]
        in_radius = [candidate for candidate in distances if candidate[0] <= 500]
        if not is_match:
            expected.append(
                (
                    request_id,
                    last_at,
                    len({driver_id for _, driver_id in in_radius}),
                    min(in_radius, default=[None])[0],
                )
            )
    assert_rows(
        find_missed_supply(table(spark, "attempts", rows), crowded=crowded), expected
    )
