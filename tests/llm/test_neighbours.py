"""Tests for approximate nearest-neighbour search against a brute-force baseline."""

import math

import numpy as np
import pytest

from ridegauge.llm.kmeans_tree import KMeansTree
from ridegauge.llm.neighbours import build_index
from ridegauge.llm.queries import embedding_neighbours, read_corpus_table
from tests.compare import assert_rows
from tests.llm.corpus import (
    pairwise_cosine_similarity,
    embeddings,
    with_conflicting_columns,
)


def compute_recall(
    results: list, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Return recall@k, asserting that each query has `k` neighbours in rank order with exact similarity scores."""
    similarities = pairwise_cosine_similarity(vectors, vectors) - 3 * np.eye(
        len(vectors)
    )
    hits = 0
    for query_id in query_ids:
        neighbours = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        expected_scores = sorted(
            similarities[query_id, [row.vec_id for row in neighbours]], reverse=True
        )
        assert [row.score for row in neighbours] == pytest.approx(
            expected_scores, 1e-12
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(np.argsort(-similarities[query_id])[:k])
        )
    return hits / k / len(query_ids)


def test_best_bin_first_visits_each_leaf_once_and_assigned_leaf_early():
    points = np.random.default_rng(1).normal(size=(600, 3))
    tree = KMeansTree.fit(points, branching=4, leaf_points=10, seed=0)
    leaves = tree.leaves_of(points)
    traversals = [list(tree.best_bins(point)) for point in points]
    assert all(
        sorted(traversal)
        == [node for node, children in enumerate(tree.children) if not children]
        for traversal in traversals
    )
    assert (
        len(traversals[0]) > 60
        and np.mean(
            [traversal.index(leaf) for traversal, leaf in zip(traversals, leaves)]
        )
        < 1
    )


def test_calibrated_recall_generalizes_while_probing_few_leaves(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(30, 16)).repeat(100, axis=0) + 0.5 * rng.normal(
        size=(3000, 16)
    )
    query_ids = range(0, 3000, 7)
    index = build_index(
        embeddings(spark, enumerate(vectors)), leaf_rows=24, sample_size=1000
    )
    queries_df = embeddings(spark, [(i, vectors[i]) for i in query_ids], "query_id")
    results = index.search(
        queries_df, 5, calibration_queries=150, cell_rows=100
    ).collect()
    assert sum(map(len, index.extents.values())) == 3000
    assert compute_recall(results, vectors, query_ids, 5) >= 0.9
    assert (
        results[0].measured_recall >= 0.95
        and results[0].visits < len(index.extents) / 5
    )


def test_ties_in_oversized_leaf_resolve_to_smallest_ids(spark):
    rng = np.random.default_rng(3)
    duplicate_vector = rng.normal(size=13)
    index = build_index(
        embeddings(
            spark,
            [
                (i, rng.normal(size=13) if i % 3 else duplicate_vector)
                for i in range(600)
            ],
        )
    )
    results_df = index.search(
        embeddings(spark, [(3, duplicate_vector)], "query_id"), 4, cell_rows=16
    )
    assert_rows(
        results_df.select("rank", "vec_id", "score"),
        [(1, 0, 1.0), (2, 6, 1.0), (3, 9, 1.0), (4, 12, 1.0)],
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_rows = [
        (1, None),
        (2, [0.0, 0.0]),
        (3, [1.0, None]),
        (4, [math.nan, 1.0]),
        (None, [1.0, 0.0]),
    ]
    rows = [*invalid_rows, (5, [2.0]), (5, [2.0]), (6, [0.0, 1.0]), (7, [-3.0, 4.0])]
    queries_df = with_conflicting_columns(
        embeddings(spark, [*rows[:-2], (9, [0.0, 3.0, 4.0])], "query_id")
    )
    results_df = build_index(
        with_conflicting_columns(embeddings(spark, rows)), leaf_rows=1
    ).search(queries_df, 5)
    expected = [
        (5, 1, 6, 0.0),
        (5, 2, 7, -0.6),
        (9, 1, 6, 0.6),
        (9, 2, 7, 0.48),
        (9, 3, 5, 0.0),
        (9, 4, 5, 0.0),
    ]
    assert_rows(results_df.select("query_id", "rank", "vec_id", "score"), expected)


@pytest.mark.parametrize(
    ("rows", "queries"),
    [([], [(1, [1.0])]), ([(1, [1.0])], []), ([(1, [1.0])], [(1, [1.0])])],
)
def test_returns_no_results_without_candidates_or_queries(spark, rows, queries):
    assert (
        build_index(embeddings(spark, rows))
        .search(embeddings(spark, queries, "query_id"), 5)
        .collect()
        == []
    )


def test_meets_target_recall_on_sample_embeddings(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    vectors = np.array(
        [
            row.embedding
            for row in sorted(
                read_corpus_table(spark, data_dir, "embeddings").collect()
            )
        ]
    )
    assert (
        compute_recall(
            embedding_neighbours(spark, data_dir).collect(),
            vectors,
            range(0, len(vectors), 50),
            5,
        )
        >= 0.95
    )
