"""Shared helpers for near-duplicate detection on texts and vectors.

Exact duplicates are first collapsed into a single `node`, so they are searched and linked only once.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.operators.components import connected_components
from ridegauge.operators.joins import join_aggregate
from ridegauge.sources.scratch import materialize


def content_digest(content: Column) -> Column:
    """Return the SHA-256 hash of a text or vector, truncated to 128 bits, for use as a join key."""
    return F.substring(F.unhex(F.sha2(content.cast("string"), 256)), 1, 16).alias(
        "digest"
    )


def deduplicate_by_digest(df: DataFrame, id_column: str) -> DataFrame:
    """Return one row per `digest`, with its minimum id, number of `copies` and a unique `node` id.

    Callers must materialize the result because `node` is nondeterministic.
    """
    content_columns = [name for name in df.columns if name != id_column]
    deduplicated_df = df.groupBy(*content_columns).agg(
        F.min(id_column).alias(id_column), F.count("*").alias("copies")
    )
    return deduplicated_df.withColumn("node", F.monotonically_increasing_id())


def with_component_id(
    nodes_df: DataFrame, edges_df: DataFrame, id_column: str
) -> DataFrame:
    """Add `component`, a unique label per connected component, and `component_id`, the component's minimum id."""
    components_df = materialize(
        connected_components(edges_df).join(nodes_df.select("node", id_column), "node")
    )
    min_ids_df = components_df.groupBy("component").agg(
        F.min(id_column).alias("component_id")
    )
    labels_df = join_aggregate(components_df.drop(id_column), min_ids_df, ["component"])
    singleton_defaults = {
        "component": F.coalesce("component", "node"),
        "component_id": F.coalesce("component_id", id_column),
    }
    return nodes_df.join(labels_df, "node", "left").withColumns(singleton_defaults)


def tile_key_columns(other_block: Column) -> dict[str, Column]:
    """Return the `low` and `high` key columns of the tile that compares a row's `block` with `other_block`."""
    return {
        "low": F.least("block", other_block),
        "high": F.greatest("block", other_block),
    }


def split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's low and high blocks, and a mask selecting each pair of distinct rows once."""
    left, right = (
        np.flatnonzero(pc.equal(tile["block"], tile[side]).to_numpy())
        for side in ("low", "high")
    )
    is_diagonal = tile["low"][0] == tile["high"][0]
    return (
        left,
        right,
        (
            left[:, None] < right
            if is_diagonal
            else np.ones((len(left), len(right)), bool)
        ),
    )


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise Hamming distances between the rows of two matrices of 64-bit words."""
    distances = np.zeros((len(left), len(right)), np.uint32)
    for left_words, right_words in zip(
        np.ascontiguousarray(left.T), np.ascontiguousarray(right.T)
    ):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances
