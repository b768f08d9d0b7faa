"""Brute-force reference implementations of calculations that cannot be expressed in SQL."""

import math
from fractions import Fraction
from itertools import combinations, pairwise


def covers(rings: list, x: float, y: float) -> bool:
    """Return whether a point is on a polygon's boundary or inside it (even-odd rule), using exact arithmetic."""
    candidate_edges = [
        edge for edge in get_edges(rings) if min(edge[1::2]) <= y <= max(edge[1::2])
    ]
    x, y, inside = Fraction(x), Fraction(y), False
    for edge in candidate_edges:
        x1, y1, x2, y2 = map(Fraction, edge)
        in_bbox = min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2)
        if in_bbox and (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1):
            return True
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


def get_edges(rings: list) -> list[tuple[float, float, float, float]]:
    """Return the edges of all rings as (x1, y1, x2, y2) tuples."""
    return [(*a, *b) for ring in rings for a, b in pairwise(ring)]


def intersection_area(a: list, b: list) -> float:
    """Return the intersection area of two polygons, summed over vertical slabs in which no edges cross."""
    all_edges = get_edges(a) + get_edges(b)
    slab_bounds = {edge[0] for edge in all_edges}
    for (x1, y1, x2, y2), (x3, y3, x4, y4) in combinations(all_edges, 2):
        if max(x1, x2) > min(x3, x4) and max(x3, x4) > min(x1, x2):
            cross_product = (x2 - x1) * (y4 - y3) - (y2 - y1) * (x4 - x3)
            if (
                cross_product
                and 0
                < (t := ((x3 - x1) * (y4 - y3) - (y3 - y1) * (x4 - x3)) / cross_product)
                < 1
            ):
                slab_bounds.add(x1 + t * (x2 - x1))

    def get_y_intervals(rings: list, x: float) -> list[tuple[float, float]]:
        ys = sorted(
            y1 + (x - x1) * (y2 - y1) / (x2 - x1)
            for x1, y1, x2, y2 in get_edges(rings)
            if (x1 > x) != (x2 > x)
        )
        return list(zip(ys[::2], ys[1::2]))

    return sum(
        (right - left) * max(0.0, min(top_a, top_b) - max(bottom_a, bottom_b))
        for left, right in pairwise(sorted(slab_bounds))
        for bottom_a, top_a in get_y_intervals(a, (left + right) / 2)
        for bottom_b, top_b in get_y_intervals(b, (left + right) / 2)
    )


def metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the haversine distance in metres between two (longitude, latitude) points."""
    lon1, lat1, lon2, lat2 = map(math.radians, (*a, *b))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(haversine))


def groups(edges: list[tuple]) -> set[frozenset]:
    """Return the connected components of a graph given as an edge list."""
    components = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def maximum_matching(edges: set[tuple]) -> int:
    """Return the size of a maximum bipartite matching, using depth-first search for augmenting paths."""
    right_to_left = {}

    def try_augment(left, visited: set) -> bool:
        for right in (edge[1] for edge in edges if edge[0] == left):
            if right not in visited:
                visited.add(right)
                if right not in right_to_left or try_augment(
                    right_to_left[right], visited
                ):
                    right_to_left[right] = left
                    return True
        return False

    return sum(try_augment(left, set()) for left in {edge[0] for edge in edges})


def area_under_curve(labelled_scores: list[tuple[bool, float]]) -> float:
    """Return the ROC AUC: the probability that a positive example outscores a negative one, counting ties as half."""
    positives, negatives = (
        [score for label, score in labelled_scores if label == target]
        for target in (True, False)
    )
    return (
        sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
        / len(positives)
        / len(negatives)
    )
