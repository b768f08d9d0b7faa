"""Compare approximate aggregations with exact results on the sample and edge-case datasets."""

from bisect import bisect_left, bisect_right
from collections.abc import Callable
from itertools import combinations

import pytest

from ridegauge.plans import estimates
from ridegauge.plans.common_sql import ENTITY_COUNTS, LOCATED, cell, metres
from tests.compare import open_tables


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_root, odd_dir) -> str:
    return f"{data_root}/sf0.01" if request.param == "sample" else odd_dir


@pytest.fixture
def exactly(folder) -> Callable[[str], list[tuple]]:
    return lambda sql: open_tables(folder).sql(f"WITH {LOCATED} {sql}").fetchall()


def test_entity_counts_are_within_five_percent(spark, folder, exactly):
    sql = f"SELECT side, zone_name, night, {ENTITY_COUNTS} FROM located GROUP BY side, zone_name, ROLLUP (night)"
    exact_counts = {row[:3]: (row[4], row[3]) for row in exactly(sql)}
    approx_counts = {
        row[:3]: row[3:]
        for row in estimates.approx_entity_counts(spark, folder).collect()
    }
    assert approx_counts.keys() == exact_counts.keys()
    for key, pair in approx_counts.items():
        for estimate, count in zip(pair, exact_counts[key]):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_pickup_quantile_rank_error_is_within_half_a_percent(spark, folder, exactly):
    sql = f"SELECT zone_name, list({metres('request_', 'driver_')}) FROM located WHERE is_match AND side = 'request'"
    distances = {
        zone: sorted(values) for zone, values in exactly(f"{sql} GROUP BY ALL")
    }
    rows = estimates.approx_pickup_quantiles(spark, folder).collect()
    expected = [
        (zone, quantile, len(values))
        for zone, values in distances.items()
        for quantile in (0.5, 0.9, 0.99)
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    for zone, quantile, n_matches, estimate in rows:
        assert (
            bisect_left(distances[zone], estimate - 0.001) / n_matches
            <= quantile + 0.005
        )
        assert (
            bisect_right(distances[zone], estimate + 0.001) / n_matches
            >= quantile - 0.005
        )


def test_hot_cells_include_heavy_hitters_and_exclude_infrequent_cells(
    spark, folder, exactly
):
    sql = f"SELECT {cell(256)}, count(*) FROM points WHERE side = 'request' AND NOT is_match GROUP BY ALL"
    exact_counts = {row[:2]: row[2] for row in exactly(sql)}
    total = sum(exact_counts.values())
    rows = estimates.approx_hot_cells(spark, folder).collect()
    assert {
        cell_key for cell_key, count in exact_counts.items() if count >= 0.003 * total
    } <= {row[:2] for row in rows}
    for row in rows:
        assert row.n_failed == total
        assert exact_counts[row[:2]] >= 0.002 * total
        assert abs(row.failed_estimate - exact_counts[row[:2]]) <= 0.001 * total


def test_driver_overlap_error_is_within_five_percent_of_union(spark, folder, exactly):
    sql = "SELECT zone_name, list(DISTINCT entity_id) FROM located WHERE side = 'driver' GROUP BY ALL"
    zone_drivers = {zone: set(ids) for zone, ids in exactly(sql)}
    rows = estimates.approx_driver_overlap(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == list(
        combinations(sorted(zone_drivers), 2)
    )
    for a, b, approx_intersection, jaccard in rows:
        intersection_size = len(zone_drivers[a] & zone_drivers[b])
        union_size = len(zone_drivers[a] | zone_drivers[b])
        assert abs(approx_intersection - intersection_size) <= max(0.05 * union_size, 2)
        assert abs(jaccard - intersection_size / union_size) <= 0.05
