"""Random-hyperplane LSH (Charikar, "Similarity estimation techniques from rounding algorithms", 2002)."""

from dataclasses import dataclass
from functools import cached_property
from math import acos, ceil, cos, log, log2, pi
from typing import Self

import numpy as np
import pyarrow as pa

from ridegauge.llm.duplicates import hamming_distances, split_tile
from ridegauge.llm.vectors import to_unit_vectors

NO_CLIQUE = -1

_LEAST_KEY_BITS, _LEAST_SKETCH_BITS = 6, 256
_MIN_HOT_BUCKET_SIZE = 8


@dataclass(frozen=True)
class HyperplaneHash:
    """Locality-sensitive hashing for cosine similarity.

    A vector's sketch has one sign bit per hyperplane, and each hash table uses a slice of those bits as its key.
    A hyperplane separates two vectors with probability angle / pi. Two vectors are a candidate pair if they
    share a key and the Hamming distance between their sketches is at most `most_differing`.
    """

    threshold: float
    dimensions: int
    tables: int
    key_bits: int
    sketch_bits: int
    most_differing: int
    seed: int

    @classmethod
    def designed_for(
        cls,
        threshold: float,
        dimensions: int,
        min_buckets: float,
        miss: float,
        seed: int,
    ) -> Self:
        """Choose parameters for at least `min_buckets` per table and a false negative rate `miss` at the threshold."""
        flip_prob = acos(threshold) / pi
        key_bits = max(_LEAST_KEY_BITS, ceil(log2(max(min_buckets, 1))))
        num_tables = ceil(log(miss / 2) / log(1 - (1 - flip_prob) ** key_bits))
        sketch_bits = max(_LEAST_SKETCH_BITS, 64 * ceil(num_tables * key_bits / 64))
        binomial_pmf = np.polynomial.polynomial.polypow(
            [1 - flip_prob, flip_prob], sketch_bits, maxpower=sketch_bits
        )
        max_distance = int(np.searchsorted(np.cumsum(binomial_pmf), 1 - miss / 2))
        return cls(
            threshold, dimensions, num_tables, key_bits, sketch_bits, max_distance, seed
        )

    def crowd_centres(self, sample: pa.ChunkedArray) -> np.ndarray:
        """Return the unit centroids of the near-duplicate clusters large enough to be detected in a sample."""
        unit_vectors = to_unit_vectors(sample, self.dimensions)
        is_similar = unit_vectors @ unit_vectors.T >= self.threshold
        centres = []
        while (neighbour_counts := is_similar.sum(axis=1)).max(
            initial=0
        ) >= _MIN_HOT_BUCKET_SIZE:
            cluster_mask = is_similar[neighbour_counts.argmax()].copy()
            centres.append(unit_vectors[cluster_mask].sum(axis=0))
            is_similar[:, cluster_mask] = False
        centres = np.reshape(centres, (-1, self.dimensions))
        return centres / np.linalg.norm(centres, axis=1, keepdims=True)

    def hash(self, vectors: pa.Array, centres: np.ndarray) -> pa.Array:
        """Compute each vector's `sketch`, bucket `keys` (one per table) and `clique`.

        A clique contains the vectors within half the threshold angle of one of the `centres`. By the triangle
        inequality, every pair in a clique meets the similarity threshold.
        """
        unit_vectors = to_unit_vectors(vectors, self.dimensions)
        sketches = np.packbits(unit_vectors @ self._planes > 0, axis=1)
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * self.tables
        is_near_centre = unit_vectors @ centres.T > cos(acos(self.threshold) / 2) + 1e-9
        cliques = np.where(is_near_centre, np.arange(len(centres)), len(centres)).min(
            axis=1, initial=len(centres)
        )
        columns = {
            "sketch": pa.array(map(bytes, sketches), pa.binary()),
            "keys": pa.ListArray.from_arrays(offsets, self._keys(sketches).ravel()),
            "clique": np.where(cliques < len(centres), cliques, NO_CLIQUE),
        }
        return pa.record_batch(columns).to_struct_array()

    def screen_tile(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to the rows in a candidate pair, using sketches rather than embeddings."""
        is_candidate = np.zeros(len(tile), bool)
        for row_indices in self._candidate_pairs(tile):
            is_candidate[row_indices] = True
        return tile.filter(is_candidate)

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's candidate pairs by exact cosine similarity.

        Return each matched `node` with its number of matching rows in this tile (`reaches`) and the root of its
        local connected component (`other`).
        """
        src, dst = self._candidate_pairs(tile)
        unit_vectors = to_unit_vectors(tile["embedding"], self.dimensions)
        copies = tile["copies"].to_numpy()
        is_similar = (unit_vectors @ unit_vectors.T)[src, dst] >= self.threshold
        src, dst = src[is_similar], dst[is_similar]
        degrees = np.bincount(src, copies[dst], len(tile)) + np.bincount(
            dst, copies[src], len(tile)
        )
        nodes = tile["node"].to_numpy()
        roots = _find_component_roots(len(tile), src, dst)
        return pa.table(
            {"node": nodes, "other": nodes[roots], "reaches": degrees.astype(np.int64)}
        ).filter(degrees > 0)

    def _candidate_pairs(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of a tile's candidate pairs.

        To avoid double counting, a pair is emitted only for the first table in which its keys match. Pairs within
        a clique are excluded because they are counted with the clique.
        """
        sketches = np.frombuffer(
            b"".join(tile["sketch"].to_pylist()), np.uint8
        ).reshape(len(tile), -1)
        packed, (left, right, pair_mask) = sketches.view(np.uint64), split_tile(tile)
        cliques = tile["clique"].to_numpy()
        pair_mask &= (cliques[left, None] != cliques[right]) | (
            cliques[right] == NO_CLIQUE
        )
        src, dst = np.nonzero(
            pair_mask
            & (hamming_distances(packed[left], packed[right]) <= self.most_differing)
        )
        src, dst = left[src], right[dst]
        for keys in self._keys(sketches).T[: tile["table"][0].as_py()]:
            is_new = keys[src] != keys[dst]
            src, dst = src[is_new], dst[is_new]
        return src, dst

    def _keys(self, sketches: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(sketches, axis=1, count=self.tables * self.key_bits)
        return bits.reshape(len(sketches), self.tables, self.key_bits) @ (
            1 << np.arange(self.key_bits)
        )

    @cached_property
    def _planes(self) -> np.ndarray:
        return np.random.default_rng(self.seed).standard_normal(
            (self.dimensions, self.sketch_bits)
        )


def _find_component_roots(
    num_rows: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest row index in each row's connected component, given edges between `src` and `dst`."""
    roots = np.arange(num_rows)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots
