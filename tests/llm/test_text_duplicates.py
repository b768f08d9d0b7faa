"""Tests for circulant MinHash and near-duplicate text clustering, checked against brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from ridegauge.llm import queries_sql
from ridegauge.llm.crowded_buckets import HOT_BUCKET_SIZE, prune_hot_buckets
from ridegauge.llm.minhash import UNIVERSE_SIZE, CirculantMinHash
from ridegauge.llm.queries import document_duplicates
from ridegauge.llm.text_duplicates import drop_near_duplicates, near_duplicates
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def brute_force_deduplicate(texts: list[str], threshold: str) -> list[tuple]:
    word_lists = [text.lower().split() for text in texts]
    shingle_sets = [
        {" ".join(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        for words in word_lists
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if Fraction(len(a & b), len(a | b)) >= Fraction(threshold)
    ]
    canonical_ids = {
        member: min(cluster)
        for cluster in brute_force.groups(edges)
        for member in cluster
    }
    return [
        (i, len(shingles), canonical_ids.get(i, i), canonical_ids.get(i, i) == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def test_kth_signature_value_is_min_of_second_permutation_shifted_by_k():
    minhash = CirculantMinHash()
    hashes = np.random.default_rng(1).integers(0, 2**63, 1500).astype(np.uint64)
    initial_permutation, circulant_permutation = minhash.permutations
    hashes[0] = initial_permutation.argmin()
    positions = initial_permutation[hashes % UNIVERSE_SIZE]
    assert all(
        minhash.signature(hashes)[k - 1]
        == np.roll(circulant_permutation, k)[positions].min()
        for k in (1, 2, 200)
    )


def test_signature_match_rate_approximates_jaccard_similarity():
    minhash = CirculantMinHash()
    rng = np.random.default_rng(2)
    unions = rng.integers(0, 2**63, (200, 100)).astype(np.uint64)
    matches = np.array(
        [
            minhash.signature(union[:90]) == minhash.signature(union[10:])
            for union in unions
        ]
    )
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    assert matches.reshape(-1, minhash.band_rows).all(axis=1).mean() == pytest.approx(
        0.8**minhash.band_rows, abs=0.02
    )


@pytest.mark.parametrize(
    ("threshold", "block_bytes", "crowd_size"),
    [
        ("0.8", 20_000, HOT_BUCKET_SIZE),
        ("0.85", 2 << 20, HOT_BUCKET_SIZE),
        ("0.8", 8000, 3),
    ],
)
def test_clusters_match_brute_force(spark, threshold, block_bytes, crowd_size):
    dense_cluster = [
        replace_random_words(generate_text("crowd", 150), i, i % 7) for i in range(70)
    ]
    variants = [
        replace_random_words(text, f"again {i}", 1)
        for i, text in enumerate(dense_cluster[::3])
    ]
    sliding_windows = [
        " ".join(generate_text("chain", 400).split()[start : start + 100])
        for start in range(0, 280, 7)
    ]
    with_boilerplate = [
        f"{generate_text('licence', 60)} {generate_text(i, 5 + i)}" for i in range(30)
    ]
    texts = [*dense_cluster, *variants, *sliding_windows, *with_boilerplate]
    texts = texts[1::2] + texts[::2]
    minhash = CirculantMinHash(float(threshold))
    result_df = near_duplicates(
        documents(spark, enumerate(texts)), minhash, block_bytes, crowd_size
    )
    assert_rows(result_df, brute_force_deduplicate(texts, threshold))


def test_pruning_splits_boilerplate_hot_bucket_without_losing_similar_pairs(spark):
    def make_boilerplate_text(word_prefix: object, n_extra_words: int) -> str:
        return " ".join(
            [
                *(f"passage{i}" for i in range(84)),
                *(f"{word_prefix}-{i}" for i in range(n_extra_words)),
            ]
        )

    # With 20 extra words, Jaccard similarity to the boilerplate alone is exactly at the threshold.
    mostly_boilerplate = [
        make_boilerplate_text(f"short{n_extra_words}", n_extra_words)
        for n_extra_words in (0, 1, 5, 10, 20, 21)
    ]
    extended_texts = [
        make_boilerplate_text("short10", n_extra_words) for n_extra_words in (32, 33)
    ]
    dissimilar_texts = [make_boilerplate_text(i, 60) for i in range(100)]
    texts = [
        *mostly_boilerplate,
        *extended_texts,
        *dissimilar_texts,
        *(replace_random_words(text, 0, 1) for text in dissimilar_texts[:20]),
    ]
    nodes_df = documents(spark, enumerate(texts)).toDF("node", "text")
    minhash = CirculantMinHash()
    members_df = nodes_df.selectExpr(
        "node", "0L AS bucket", "node AS family", "-1L AS anchor"
    )

    pruned_df = prune_hot_buckets(members_df, nodes_df, minhash, crowd_size=8)
    buckets = pruned_df.groupBy("bucket").agg({"node": "collect_list"}).collect()
    candidate_pairs = {
        pair for _, node_ids in buckets for pair in combinations(sorted(node_ids), 2)
    }
    shingle_sets = [minhash.shingles(text.encode()) for text in texts]
    similar_pairs = {
        (i, j)
        for i, j in combinations(range(len(texts)), 2)
        if minhash.are_similar(shingle_sets[i], shingle_sets[j])
    }
    assert {(0, 4), (3, 6)} < similar_pairs <= candidate_pairs and len(
        candidate_pairs
    ) < 2 * len(similar_pairs)


def test_handles_edge_case_rows_and_pairs_at_threshold(spark):
    def make_numbered_text(word_prefix: str, n_shingles: int) -> str:
        return " ".join(f"{word_prefix}{i}" for i in range(n_shingles + 4))

    long_text = make_numbered_text("long", 100_000)
    cases = [
        (1, None, 0, 1),
        (2, None, 0, 2),
        (3, " \n", 0, 3),
        (4, " \n", 0, 4),
        (5, "Two É", 1, 5),
        (6, "tWO\v\tÉ ", 1, 5),
        (7, "two é", 1, 7),
        (7, "two é", 1, 7),
        (None, "two é", 1, 7),
        (8, make_numbered_text("a", 20), 20, 8),
        (9, make_numbered_text("a", 17), 17, 8),
        (10, make_numbered_text("b", 100), 100, 10),
        (11, make_numbered_text("b", 84), 84, 11),
        (12, long_text, 100_000, 12),
        (13, long_text + " more", 100_001, 12),
        (14, make_numbered_text("long", 50_000), 50_000, 14),
    ]
    result_df = near_duplicates(
        with_conflicting_columns(documents(spark, [case[:2] for case in cases])),
        CirculantMinHash(0.85),
    )
    assert_rows(
        result_df,
        [
            (doc_id, n_shingles, canonical_id, doc_id == canonical_id)
            for doc_id, _, n_shingles, canonical_id in cases
        ],
    )


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    rows = [
        (3, generate_text(1)),
        *[(2, replace_random_words(generate_text(1), 1, 1))] * 3,
        (4, generate_text(2)),
        (5, None),
        (6, None),
        *[(None, "a")] * 2,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), [rows[1], *rows[4:8]])


def test_deduplication_uses_single_join_when_canonical_rows_are_unique(spark):
    rows = [
        (1, generate_text(1)),
        (1, replace_random_words(generate_text(1), 1, 1)),
        *[(2, generate_text(1))] * 2,
        (None, generate_text(1)),
        (3, generate_text(2)),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert (
        deduplicated_df._jdf.queryExecution().optimizedPlan().toString().count("Join ")
        == 1
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3]


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_clusters_match_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert_matches_sql(
        document_duplicates(spark, data_dir), queries_sql.DOCUMENT_DUPLICATES, data_dir
    )
