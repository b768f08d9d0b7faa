"""Tests for near-duplicate vector clustering, checked against brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from ridegauge.llm import queries_sql
from ridegauge.llm.hyperplanes import HyperplaneHash
from ridegauge.llm.queries import embedding_duplicates
from ridegauge.llm.vector_duplicates import near_duplicate_vectors
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import (
    pairwise_cosine_similarity,
    embeddings,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Return a dense cluster with near-threshold outer points, exact duplicates, a chain on an arc and unrelated vectors."""
    rng = np.random.default_rng(3)
    dense_cluster = rng.normal(size=24) + np.repeat(
        [[0.22], [0.08]], [90, 60], axis=0
    ) * rng.normal(size=(150, 24))
    arc = np.zeros((12, 24))
    arc[:, 0], arc[:, 1] = np.cos(np.arange(12) * 0.3), np.sin(np.arange(12) * 0.3)
    return rng.permutation(
        np.concatenate(
            [
                dense_cluster,
                dense_cluster[[0] * 20 + [1, -1]],
                3 * arc,
                rng.normal(size=(100, 24)),
            ]
        )
    )


def test_links_are_counted_once_when_hot_buckets_are_split(spark, vectors):
    is_linked = (pairwise_cosine_similarity(vectors, vectors) >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    canonical_ids = {
        member: min(cluster)
        for cluster in brute_force.groups(np.argwhere(is_linked).tolist())
        for member in cluster
    }
    expected = [
        (i, int(n_links), canonical_ids.get(i, i), canonical_ids.get(i, i) == i)
        for i, n_links in enumerate(is_linked.sum(axis=1))
    ]
    assert_rows(
        near_duplicate_vectors(embeddings(spark, enumerate(vectors)), block_rows=16),
        expected,
    )


def test_embedding_duplicates_match_reference_sql(spark, vectors, tmp_path):
    embeddings_df = embeddings(
        spark, [*enumerate(vectors), (-1, None), (-2, [0.0] * 24)]
    )
    embeddings_df.selectExpr("vec_id", "CAST(embedding AS array<float>)").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert_matches_sql(
        embedding_duplicates(spark, str(tmp_path)),
        queries_sql.EMBEDDING_DUPLICATES,
        tmp_path,
    )


@pytest.mark.parametrize("buckets", [1, 10**7])
def test_lsh_meets_target_recall_at_threshold(buckets):
    hasher = HyperplaneHash.designed_for(0.95, 64, buckets, miss=0.05, seed=0)
    rng = np.random.default_rng(4)
    bases = np.linalg.qr(rng.normal(size=(2000, 64, 2))).Q
    left = bases[..., 0]
    right = bases @ [0.95, math.sqrt(1 - 0.95**2)]
    hashed = [
        hasher.hash(pa.array(list(side)), centres=left[:0]) for side in (left, right)
    ]
    keys = [np.array(side.field("keys").to_pylist()) for side in hashed]
    assert (
        2**hasher.key_bits >= buckets and (keys[0] == keys[1]).any(axis=1).mean() > 0.95
    )


def test_scales_to_dense_cluster_of_30k_near_duplicates(spark):
    rng = np.random.default_rng(5)
    dense_cluster = rng.normal(size=32) + 0.05 * rng.normal(size=(30_000, 32))
    result_df = near_duplicate_vectors(
        embeddings(spark, enumerate([*dense_cluster, *rng.normal(size=(1000, 32))]))
    )
    assert_rows(
        result_df.groupBy("n_links", "kept").count(),
        [(29_999, True, 1), (29_999, False, 29_999), (0, True, 1000)],
    )


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    similar_rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300]),
        (22, [2.0, 0.0, 0.1]),
        (22, [2.0, 0.0, 0.1]),
        (None, [5.0, 0.0]),
    ]
    result_df = near_duplicate_vectors(
        with_conflicting_columns(
            embeddings(
                spark, [*enumerate(invalid_vectors), *similar_rows, (30, [-1.0, 0.0])]
            )
        )
    )
    expected_singletons = [(i, 0, i, True) for i in [*range(len(invalid_vectors)), 30]]
    assert_rows(
        result_df, expected_singletons + [(i, 4, 20, i == 20) for i, _ in similar_rows]
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_vectors(embeddings(spark, [])).collect() == []
