"""A hierarchical k-means tree with best-bin-first search.

See Muja and Lowe, "Scalable nearest neighbor algorithms for high dimensional data" (2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from math import ceil

import numpy as np

_LLOYD_STEPS = 10


@dataclass(frozen=True)
class KMeansTree:
    """A tree of centroids rooted at node 0. Sibling IDs are contiguous, and a subtree's leaf IDs are nearly so."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_points: float, seed: int
    ) -> "KMeansTree":
        """Recursively split the distinct points with k-means until no leaf has more than `leaf_points`."""
        rng = np.random.default_rng(seed)
        centres = [np.zeros(sample.shape[1])]
        children = [range(0)]
        stack = [(0, np.unique(sample, axis=0))]
        while stack:
            node, points = stack.pop()
            clusters = _fit_kmeans(
                points, min(branching, ceil(len(points) / leaf_points)), rng
            )
            if len(clusters) > 1:
                children[node] = range(len(centres), len(centres) + len(clusters))
                centres += [cluster.mean(axis=0) for cluster in clusters]
                children += [range(0)] * len(clusters)
                stack += zip(children[node], clusters)
        return cls(np.stack(centres), children)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if len(rows) and (children := self.children[node]):
                assignments = _nearest_centre_indices(
                    points[rows], self.centres[children.start : children.stop]
                )
                stack += [
                    (child, rows[assignments == index])
                    for index, child in enumerate(children)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, always expanding the queued node with the nearest centre."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heappop(queue)
            if children := self.children[node]:
                distances = np.square(
                    self.centres[children.start : children.stop] - query
                ).sum(axis=1)
                for branch in zip(distances.tolist(), children):
                    heappush(queue, branch)
            else:
                yield node


def _fit_kmeans(
    points: np.ndarray, max_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Split the points into at most `max_clusters` non-empty clusters using Lloyd's algorithm."""
    if max_clusters < 2:
        return [points]
    centres = rng.choice(points, max_clusters, replace=False)
    for _ in range(_LLOYD_STEPS):
        assignments = _nearest_centre_indices(points, centres)
        clusters = [
            points[assignments == cluster_id] for cluster_id in np.unique(assignments)
        ]
        centres = np.stack([cluster.mean(axis=0) for cluster in clusters])
    return clusters


def _nearest_centre_indices(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.square(centres).sum(axis=1) - 2 * (points @ centres.T)).argmin(axis=1)
