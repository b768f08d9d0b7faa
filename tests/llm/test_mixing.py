"""Tests for mixing sources with temperature sampling."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridegauge.llm.mixing import Mixture, mix_sources
from tests.compare import assert_rows
from tests.llm.corpus import documents, with_conflicting_columns

SOURCES = ["web"] * 900 + ["books"] * 150 + [None] * 40
ROWS = [(i, "word " * (i % 17), source) for i, source in enumerate(SOURCES)]
TOKENS_BY_SOURCE = {
    name: sum(i % 17 + 1 for i, _, source in ROWS if source == name)
    for name in set(SOURCES)
}


def entropy(weights) -> float:
    probs = np.array(list(weights)) / sum(weights)
    return -(probs * np.log(probs)).sum()


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, ROWS, "text source")


@pytest.fixture(scope="module")
def mixture(corpus) -> Mixture:
    return mix_sources(corpus, evenness=0.6, max_epochs=10)


def test_exponent_achieves_target_entropy(mixture):
    weights = {row.source: row.weight for row in mixture.sources.collect()}
    normalizer = sum(size**mixture.exponent for size in TOKENS_BY_SOURCE.values())
    assert weights == pytest.approx(
        {
            name: size**mixture.exponent / normalizer
            for name, size in TOKENS_BY_SOURCE.items()
        }
    )
    assert entropy(weights.values()) == pytest.approx(
        0.4 * entropy(TOKENS_BY_SOURCE.values()) + 0.6 * np.log(3), abs=1e-6
    )


def test_each_source_fills_its_quota_to_within_one_document(mixture):
    sampled_rows = mixture.drawn.collect()
    for source in mixture.sources.collect():
        source_rows = [row for row in sampled_rows if row.source == source.source]
        assert 0 <= source.quota - sum(row.tokens for row in source_rows) < 17
        sample_counts, full_epochs = Counter(row.doc_id for row in source_rows), int(
            source.epochs
        )
        assert {sample_counts[i] for i, _, name in ROWS if name == source.source} == {
            full_epochs,
            full_epochs + 1,
        }
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
        assert sum(
            row.tokens for row in source_rows if row.progress < 0.5
        ) == pytest.approx(source.quota / 2, rel=0.25)


def test_reshuffles_documents_each_epoch(mixture):
    source_rows = (
        mixture.drawn.where("source IS NULL").orderBy("progress", "doc_id").collect()
    )
    first_order, second_order = (
        [row.doc_id for row in source_rows if row.epoch == epoch] for epoch in (0, 1)
    )
    assert first_order != second_order and sorted(first_order) == sorted(second_order)


def test_mixture_is_deterministic_and_avoids_python_udfs_and_hash_shuffles(
    corpus, mixture, many_tasks
):
    resampled_df = mix_sources(corpus.repartition(7), evenness=0.6, max_epochs=10).drawn
    assert_rows(resampled_df, mixture.drawn.collect())
    plan = mixture.drawn._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("Python", "InArrow", "Pandas", "Exchange hashpartitioning")
    )


def test_max_epochs_limits_upsampling(corpus):
    capped_mixture = mix_sources(corpus, evenness=1, max_epochs=2, budget=5000)
    assert 0 < capped_mixture.exponent < 1
    assert 1.99 < max(row.epochs for row in capped_mixture.sources.collect()) <= 2
    last_epoch, total_tokens = capped_mixture.drawn.agg(
        F.max("epoch"), F.sum("tokens")
    ).first()
    assert last_epoch == 1 and 4950 < total_tokens <= 5001


def test_rejects_infeasible_token_budget(corpus):
    with pytest.raises(ValueError, match="cannot be drawn"):
        mix_sources(corpus, max_epochs=2, budget=10**6)


def test_zero_evenness_samples_each_edge_case_row_once(spark):
    rows = [
        (None, None, None),
        (1, "", "a"),
        (2, "long " * 200_000, "a"),
        *[(3, "same text", "b")] * 3,
    ]
    sampled_rows = mix_sources(
        with_conflicting_columns(documents(spark, rows, "text source")), evenness=0
    ).drawn.collect()
    assert Counter(row[:3] for row in sampled_rows) == Counter(rows)
    assert sorted(row.tokens for row in sampled_rows) == [1, 1, 3, 3, 3, 200_001]
    assert {(row.row, row.pool, row.block, row.epoch) for row in sampled_rows} == {
        ("extra", "extra", "extra", 0)
    }


def test_balanced_and_empty_inputs_are_unchanged(spark):
    balanced_df = documents(
        spark, [(i, "word", str(i % 3)) for i in range(30)], "text source"
    )
    assert sorted(
        row.doc_id for row in mix_sources(balanced_df).drawn.collect()
    ) == list(range(30))
    assert mix_sources(balanced_df.limit(0)).drawn.collect() == []
