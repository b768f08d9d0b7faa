"""Compute the maximum possible matches per run using exact maximum bipartite matching."""

from collections.abc import Hashable, Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.functions.sphere import pickup_metres
from ridegauge.operators.attempts import RUN_KEYS
from ridegauge.operators.components import connected_components
from ridegauge.operators.joins import join_aggregate
from ridegauge.sources.scratch import materialize, release
from ridegauge.tasks import register_module_by_value

register_module_by_value(__name__)

_PAIR_KEYS = ("request_id", "driver_id")
_COMPONENT_KEYS = (*RUN_KEYS, "component")
_MATCHING_SIZE_SCHEMA = "matching_id string, computed_at bigint, n_possible bigint"
_UNMATCHED = -1


def compute_headroom(attempts: DataFrame, max_metres: float = 1000.0) -> DataFrame:
    """Count the requests, matched requests and maximum possible matches per run.

    An attempted pair is feasible if it matched or its pickup distance is at most `max_metres`.
    """
    is_feasible = F.col("is_match") | (pickup_metres() <= max_metres)
    matching_sizes = compute_maximum_matching_sizes(
        attempts.filter(is_feasible).select(*RUN_KEYS, *_PAIR_KEYS).distinct()
    )
    return (
        attempts.groupBy(*RUN_KEYS, "request_id")
        .agg(F.max("is_match").alias("is_match"))
        .groupBy(*RUN_KEYS)
        .agg(
            F.count("*").alias("n_requests"), F.count_if("is_match").alias("n_matched")
        )
        .join(matching_sizes.hint("merge"), list(RUN_KEYS), "left")
        .fillna({"n_possible": 0})
    )


def compute_maximum_matching_sizes(pairs: DataFrame) -> DataFrame:
    """Compute each run's maximum matching size, `n_possible`, from distinct request-driver pairs.

    Matching a degree-one node to its only neighbour is always optimal, so both are removed first. The remaining
    graph splits into disjoint connected components, each solved independently within a single task.
    """
    pairs = materialize(pairs.select(*RUN_KEYS, *_PAIR_KEYS))
    leaf_match_counts = []
    for leaf_key, partner_key in (_PAIR_KEYS, _PAIR_KEYS[::-1]):
        leaves = pairs.groupBy(*RUN_KEYS, leaf_key).count().filter("count = 1")
        matched_partners = materialize(
            join_aggregate(pairs, leaves, [*RUN_KEYS, leaf_key])
            .select(*RUN_KEYS, partner_key)
            .distinct()
        )
        leaf_match_counts.append(matched_partners.groupBy(*RUN_KEYS).count())
        previous_pairs = pairs
        pairs = materialize(
            pairs.join(matched_partners, [*RUN_KEYS, partner_key], "left_anti")
        )
        release(previous_pairs)

    # A hash collision is harmless: it would only send two components to the same task.
    endpoint_columns = {
        endpoint: F.xxhash64(F.lit(id_column), *RUN_KEYS, id_column)
        for endpoint, id_column in zip(("node", "other"), _PAIR_KEYS)
    }
    edges = pairs.withColumns(endpoint_columns)
    component_pairs = join_aggregate(
        edges, connected_components(edges), ["node"], "left"
    ).select(*_COMPONENT_KEYS, *_PAIR_KEYS)
    component_match_counts = (
        component_pairs.repartition(*_COMPONENT_KEYS)
        .sortWithinPartitions(*_COMPONENT_KEYS)
        .mapInArrow(_solve_sorted_components, _MATCHING_SIZE_SCHEMA)
    )
    return (
        component_match_counts.union(leaf_match_counts[0])
        .union(leaf_match_counts[1])
        .groupBy(*RUN_KEYS)
        .agg(F.sum("n_possible").alias("n_possible"))
    )


def _solve_sorted_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    components = groupby(rows, lambda row: row[: len(_COMPONENT_KEYS)])
    matching_sizes = (
        (
            *key[: len(RUN_KEYS)],
            _maximum_matching_size(
                _options(row[len(_COMPONENT_KEYS) :] for row in group)
            ),
        )
        for key, group in components
    )
    for chunk in batched(matching_sizes, 10_000):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*chunk)],
            names=[*RUN_KEYS, "n_possible"],
        )


def _options(pairs: Iterable[tuple[Hashable, Hashable]]) -> list[list[int]]:
    """Build an adjacency list of candidate driver indices for each request."""
    adjacency, driver_indices = {}, {}
    for request, driver in pairs:
        adjacency.setdefault(request, []).append(
            driver_indices.setdefault(driver, len(driver_indices))
        )
    return list(adjacency.values())


def _maximum_matching_size(adjacency: list[list[int]]) -> int:
    """Return the maximum matching size by Hopcroft-Karp (1973), applying disjoint augmenting paths after each BFS."""
    request_by_driver = [_UNMATCHED] * (max(map(max, adjacency)) + 1)
    unmatched = list(range(len(adjacency)))
    while True:
        levels = _compute_bfs_levels(adjacency, request_by_driver, unmatched)
        untried_drivers = {request: iter(adjacency[request]) for request in levels}
        still_unmatched = [
            request
            for request in unmatched
            if not _augment(request, untried_drivers, levels, request_by_driver)
        ]
        if len(still_unmatched) == len(unmatched):
            return len(adjacency) - len(unmatched)
        unmatched = still_unmatched


def _compute_bfs_levels(
    adjacency: list[list[int]], request_by_driver: list[int], unmatched: list[int]
) -> dict[int, int]:
    """Return each reachable request's distance, in matched edges, from the nearest unmatched request."""
    levels = dict.fromkeys(unmatched, 0)
    queue = list(unmatched)
    for request in queue:
        for driver in adjacency[request]:
            matched_request = request_by_driver[driver]
            if matched_request != _UNMATCHED and matched_request not in levels:
                levels[matched_request] = levels[request] + 1
                queue.append(matched_request)
    return levels


def _augment(
    start: int,
    untried_drivers: dict[int, Iterator[int]],
    levels: dict[int, int],
    request_by_driver: list[int],
) -> bool:
    """Search the BFS levels depth-first for an augmenting path, apply it in place and return whether one was found."""
    path_requests, path_drivers = [start], []
    while path_requests:
        driver = next(untried_drivers[path_requests[-1]], None)
        if driver is None:
            path_requests.pop()
            del path_drivers[-1:]
        elif request_by_driver[driver] == _UNMATCHED:
            for request, assigned_driver in zip(path_requests, [*path_drivers, driver]):
                request_by_driver[assigned_driver] = request
            return True
        elif levels.get(request_by_driver[driver]) == len(path_requests):
            path_requests.append(request_by_driver[driver])
            path_drivers.append(driver)
    return False
