"""Tests for the weakly supervised quality classifier. The low-quality text defined here is synthetic."""

import numpy as np
import pytest

from ridegauge.llm.label_model import fit_label_model
from ridegauge.llm.labellers import (
    ABSTAIN,
    GOOD,
    JUNK,
    PROSE_LABELLERS,
    WordBatch,
    apply_labellers,
)
from ridegauge.llm.quality import QualityModel, train_quality_model
from ridegauge.llm.queries import document_quality, read_corpus_table
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

TEXT_CORRUPTIONS = [
    lambda words: " ".join(f"{word}$$$" for word in words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(word for word in words if len(word) > 4),
    lambda words: " ".join(word for word in words[:5] for _ in range(25)),
]


def junk(seed: int) -> str:
    return TEXT_CORRUPTIONS[seed % len(TEXT_CORRUPTIONS)](generate_text(seed).split())


CORPUS = list(
    enumerate(
        [
            *[generate_text(i, 2 + i) for i in range(200)],
            *map(junk, range(40)),
            None,
            "",
        ]
    )
)


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    return train_quality_model(with_conflicting_columns(documents(spark, CORPUS)))


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(5)
    accuracy_on_good = np.array([0.99, 0.9, 0.8, 0.95, 0.6])
    accuracy_on_junk = np.array([0.5, 0.9, 0.7, 0.8, 0.4])
    is_good = rng.random((60_000, 1)) < 0.7
    is_correct = rng.random((60_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_junk
    )
    votes = np.where(
        rng.random((60_000, 5)) < 0.2,
        ABSTAIN,
        np.where(is_good == is_correct, GOOD, JUNK),
    )
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)
    assert label_model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert label_model.accuracy_on_junk == pytest.approx(accuracy_on_junk, abs=0.02)
    model_predictions = label_model.posterior(votes) > 0.5
    majority_predictions = votes.sum(axis=1) >= 0
    assert (model_predictions == is_good[:, 0]).mean() > (
        majority_predictions == is_good[:, 0]
    ).mean()


def test_multiple_labellers_flag_each_corruption_and_none_flag_prose():
    texts = [generate_text(1), "", "Too short.", *map(junk, range(4))]
    votes = apply_labellers(
        PROSE_LABELLERS, WordBatch([text.encode() for text in texts])
    )
    assert (votes[0] == GOOD).all() and (votes[1:3] == ABSTAIN).all()
    assert ((votes[3:] == JUNK).sum(axis=1) >= 3).all()


def test_word_features_are_computed_per_document():
    words = WordBatch([b"a b a\tA", b"", "a É! 1$".encode()])
    assert words.counts.tolist() == [4, 0, 3] and words.lengths.tolist() == [
        1,
        1,
        1,
        1,
        1,
        2,
        2,
    ]
    assert words.uses_before.tolist() == [0, 0, 1, 2, 0, 0, 0]
    assert words.share(words.stutters).tolist() == [0.25, 0, 0]
    assert words.ordinary().tolist() == [True, True, True, False, True, False, False]


def test_repetition_ratio_is_stable_across_document_lengths():
    words = WordBatch(
        [generate_text("essay", 2000).encode(), generate_text("book", 50_000).encode()]
    )
    essay_ratio, book_ratio = words.share(words.repeats_recent)
    assert book_ratio == pytest.approx(essay_ratio, abs=0.04)
    assert JUNK not in apply_labellers(PROSE_LABELLERS, words)


def test_filter_generalises_to_unseen_documents(spark, model):
    clean_texts = [
        *[generate_text(f"unseen {i}", 1 + 5 * i) for i in range(30)],
        generate_text("long", 50_000),
    ]
    corrupted_texts = [
        *map(junk, range(500, 530)),
        generate_text("opening", 200)
        + " "
        + TEXT_CORRUPTIONS[0](generate_text("rest", 20_000).split()),
    ]
    assert [
        row.text
        for row in model.filter(
            documents(spark, enumerate(clean_texts + corrupted_texts))
        ).collect()
    ] == clean_texts


def test_training_is_invariant_to_duplicates_and_partitioning(spark, model):
    retrained_model = train_quality_model(
        documents(spark, CORPUS[::-1] + [(7, junk(0))] * 200).repartition(5)
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_scoring_handles_null_blank_and_duplicate_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, generate_text(4)),
        (None, generate_text(4)),
    ]
    scored = model.score(with_conflicting_columns(documents(spark, rows))).collect()
    assert [(row.quality, row.keep) for row in scored[:3]] == [(0.0, False)] * 3
    assert scored[3] == scored[4] and scored[3].keep and scored[3].votes == "extra"
    assert model.score(documents(spark, [])).collect() == []


def test_model_trained_on_empty_corpus_keeps_non_empty_text(spark):
    assert train_quality_model(documents(spark, [])).score(
        documents(spark, [(1, "word")])
    ).first()[2:] == (0.5, True)


def test_sample_corpus_predictions_agree_with_held_out_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    labels_df = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS is_good"
    )
    predictions_df = (
        document_quality(spark, data_dir)
        .join(labels_df, "doc_id")
        .selectExpr("is_good", "int(keep) AS kept")
    )
    keep_rate_by_label = dict(predictions_df.groupBy("is_good").avg("kept").collect())
    assert keep_rate_by_label[True] > 0.99 and keep_rate_by_label[False] < 0.1
