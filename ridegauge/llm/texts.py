"""Pass texts to NumPy in batches of bounded size, and split them into hashed words."""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_BATCH_BYTES = 1 << 20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_slices(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Return consecutive slices of `texts` of about `batch_bytes` each. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // batch_bytes)) + 1
    )
    return starmap(slice, pairwise([0, *boundaries, len(texts)]))


def iter_text_batches(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield whole texts as UTF-8 in batches of about `TEXT_BATCH_BYTES`, treating nulls as empty."""
    for batch_slice in text_slices(texts, TEXT_BATCH_BYTES):
        yield [text or b"" for text in texts[batch_slice].cast(pa.binary()).to_pylist()]


def map_text_batches(
    batch_fn: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    """Apply `batch_fn` to batches of the `text` column, producing one value of SQL type `return_type` per row."""

    @F.arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([batch_fn(batch) for batch in iter_text_batches(texts)])

    # Mark the UDF nondeterministic so Spark does not inline it into filters, which would process every text again.
    return apply_in_batches.asNondeterministic()(F.col("text").cast("string"))


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes in input order, and the word count of each text."""
    word_lists = [split_words(text) for text in texts]
    counts = np.fromiter(map(len, word_lists), np.int64, len(word_lists))
    return (
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, chain.from_iterable(word_lists)),
            np.uint64,
            counts.sum(),
        ),
        counts,
    )


def split_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def combined_hash(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Combine equal-length integer arrays element-wise into 64-bit hashes. The order of the arrays matters."""
    combined = np.ones(len(parts[0]), np.uint64)
    for part in parts:
        combined ^= part.astype(np.uint64, copy=False)
        combined *= _ODD_MULTIPLIER
        combined ^= combined >> 29
    return combined
