"""Word shingling, circulant MinHash with LSH banding, and exact Jaccard similarity verification."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, lru_cache
from math import ceil, log

import numpy as np
import pyarrow as pa

from ridegauge.llm.duplicates import hamming_distances, split_tile
from ridegauge.llm.texts import combined_hash, word_hashes, split_words

# Size of the shingle hash space used for signatures. Collisions can only add candidates.
UNIVERSE_SIZE = 1 << 20
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class CirculantMinHash:
    """Finds texts whose sets of `shingle_words`-word shingles have a Jaccard similarity of `threshold` or more.

    The whole signature is derived from two permutations (Li and Li, "C-MinHash: improving minwise hashing with
    circulant permutation", 2022). The first shuffles the shingles; MinHash value k is their minimum under the
    second, shifted circularly by k. There are enough bands of `band_rows` values to limit the false negative rate
    to `miss` for a pair exactly at the threshold; the rate is much lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 6
    miss: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def bands(self) -> int:
        """The number of LSH bands, which is also the number of buckets per text."""
        return ceil(
            log(self.miss) / log(max(1 - self.threshold**self.band_rows, self.miss))
        )

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial and circulant permutations. Each task generates them from the seed."""
        rng = np.random.default_rng(self.seed)
        return rng.permutation(UNIVERSE_SIZE).astype(np.uint32), rng.permutation(
            UNIVERSE_SIZE
        ).astype(np.uint32)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the distinct shingles. A text shorter than `shingle_words` has one, or none if it has no words."""
        words = split_words(text)
        return set(
            zip(
                *[words[start:] for start in range(min(self.shingle_words, len(words)))]
            )
        )

    def shingle_hashes(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Yield the 64-bit hashes of each text's `shingles`."""
        hashes, counts = word_hashes(texts)
        ngram_hashes = combined_hash(
            [np.roll(hashes, -offset) for offset in range(self.shingle_words)]
        )
        for stop, count in zip(np.cumsum(counts).tolist(), counts.tolist()):
            if count >= self.shingle_words:
                sorted_hashes = np.sort(
                    ngram_hashes[stop - count : stop - self.shingle_words + 1]
                )
                yield sorted_hashes[
                    np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                ]
            else:
                yield (
                    combined_hash(hashes[stop - count : stop, None])
                    if count
                    else hashes[:0]
                )

    def signature(self, shingle_hashes: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of one shingle set, ordered by shift 1, 2, ..."""
        indices = self.permutations[0][shingle_hashes % UNIVERSE_SIZE]
        mins = np.full(self.bands * self.band_rows, UNIVERSE_SIZE, np.uint32)
        for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
            np.minimum(
                mins,
                self._values_before[indices[start : start + _SHINGLE_BATCH_SIZE]].min(
                    axis=0
                ),
                out=mins,
            )
        return mins[::-1]

    def sketch(self, texts: Sequence[bytes]) -> pa.Array:
        """Return each text's `n_shingles` and LSH `buckets`. A bucket key is the hash of a band and its index."""
        hash_sets = list(self.shingle_hashes(texts))
        bands = np.stack([self.signature(hashes) for hashes in hash_sets]).reshape(
            -1, self.band_rows
        )
        keys = combined_hash(
            [np.arange(len(bands)) % self.bands + UNIVERSE_SIZE, *bands.T]
        ).view(np.int64)
        buckets = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * self.bands, keys
        )
        return pa.record_batch(
            {"n_shingles": [len(hashes) for hashes in hash_sets], "buckets": buckets}
        ).to_struct_array()

    def are_similar(self, left: set, right: set) -> bool:
        """Check whether two full shingle sets meet the Jaccard threshold, using exact arithmetic."""
        overlap = len(left & right)
        return overlap > 0 and overlap >= self._exact_threshold * (
            len(left) + len(right) - overlap
        )

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return enough verified edges (`node`, `other`) to connect all similar texts in two blocks.

        Texts with the same `family` are already in one connected component. Dissimilar pairs are pruned in bulk:
        each shingle flips one bit of a bitmap, so the Hamming distance between two bitmaps is a lower bound on the
        size of the sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
        """
        texts = tile["text"].to_pylist()
        nodes = tile["node"].to_numpy()
        components = tile["family"].to_numpy().copy()
        left, right, pair_mask = split_tile(tile)
        hash_sets = list(self.shingle_hashes(texts))
        sizes = np.array([len(hashes) for hashes in hash_sets])
        bits = 512 * ceil(sizes.mean() / 256)
        parities = [
            np.packbits(
                np.bincount((hashes % bits).astype(np.intp), minlength=bits) & 1
            )
            for hashes in hash_sets
        ]
        bitmaps = np.stack(parities).view(np.uint64)
        max_distances = (sizes[left, None] + sizes[right]) * (
            (1 - self.threshold) / (1 + self.threshold)
        ) + 1e-6
        pair_mask &= hamming_distances(bitmaps[left], bitmaps[right]) <= max_distances

        get_shingles = lru_cache(maxsize=1024)(lambda row: self.shingles(texts[row]))
        edges = []
        for src, candidate_mask in zip(left, pair_mask):
            candidates = right[candidate_mask]
            for dst in candidates[components[candidates] != components[src]]:
                if components[dst] != components[src] and self.are_similar(
                    get_shingles(src), get_shingles(dst)
                ):
                    components[components == components[dst]] = components[src]
                    edges.append((nodes[src], nodes[dst]))
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "other"]
        )

    @cached_property
    def _exact_threshold(self) -> Fraction:
        return Fraction(str(self.threshold))

    @cached_property
    def _values_before(self) -> np.ndarray:
        """A view where row i holds the circulant values before index i, so one contiguous read covers all shifts."""
        circulant = self.permutations[1]
        length = self.bands * self.band_rows
        return np.lib.stride_tricks.sliding_window_view(
            np.concatenate([circulant[-length:], circulant]), length
        )
