"""Tests for language identification on two synthetic languages and the sample corpus."""

import numpy as np
import pytest

from ridegauge.llm.gru import PAD, BiGru
from ridegauge.llm.language import LanguageModel, train_language_model
from ridegauge.llm.queries import document_languages, read_corpus_table
from tests.llm.corpus import (
    LANGUAGES,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELLED_ROWS = [
    (i, generate_text(i, 40, lang), lang) for i, lang in enumerate([*LANGUAGES] * 20)
]
INVALID_ROWS = [
    (50, None, "ghost"),
    (51, "", "ghost"),
    (52, "no label", None),
    (None, generate_text(53), "north"),
    LABELLED_ROWS[0],
]


def train(df) -> LanguageModel:
    return train_language_model(df, sample_windows=1500, steps=40)


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return train(
        with_conflicting_columns(
            documents(spark, LABELLED_ROWS + INVALID_ROWS, "text lang")
        )
    )


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = BiGru(*[weights.astype(float) for weights in BiGru.untrained(3, 4, rng)])
    windows = rng.integers(0, 5, (3, 7))
    labels = np.array([0, 3, 1])
    windows[1, 4:] = PAD

    def compute_loss(perturbed: BiGru) -> float:
        label_probs = perturbed.probabilities(windows)[labels, :, np.arange(3)]
        return -np.log(label_probs[windows != PAD]).mean()

    for name, gradient in network.gradient(windows, labels)._asdict().items():
        delta = 1e-7 * rng.normal(size=gradient.shape) * (getattr(network, name) != 0)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * delta})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4, abs=0
        )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    network = BiGru.untrained(6, 2, np.random.default_rng(2))
    middle_probs = network.probabilities(
        np.array([[1, 2, 3, PAD], [9, 2, 3, PAD], [1, 2, 9, PAD]])
    )[0, 1]
    assert len(set(middle_probs)) == 3
    assert middle_probs[0] == pytest.approx(
        network.probabilities(np.array([[1, 2, 3]]))[0, 1, 0]
    )


def test_identifies_unseen_documents_using_full_text(spark, model):
    long_text = (
        generate_text("opening", 300, "north")
        + " "
        + generate_text("rest", 40_000, "south")
    )
    rows = [
        (i, generate_text(f"unseen {i}", 8, lang), lang)
        for i, lang in enumerate([*LANGUAGES] * 30)
    ]
    predictions = model.identify(
        documents(spark, [*rows, (99, long_text, "south")], "text lang")
    ).collect()
    assert model.languages == ["north", "south"]
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score == row.lang_shares[row.lang] <= 1
        for row in predictions
    )


def test_segments_text_at_language_boundary(spark, model):
    north = generate_text(1, 60, "north")
    south = generate_text(2, 60, "south")
    mixed_row, numeric_row = model.segment(
        documents(spark, [(1, north + south), (2, "12")])
    ).collect()
    labels = [
        span.lang for span in mixed_row.lang_spans for _ in range(span.start, span.end)
    ]
    assert (
        np.mean(np.array(labels) == ["north"] * len(north) + ["south"] * len(south))
        > 0.95
    )
    assert numeric_row.lang_spans == []


def test_identify_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = 15 😀"),
        (None, "北京"),
        (5, generate_text(5)),
        (5, generate_text(5)),
    ]
    predictions = model.identify(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert [(row.lang_pred, row.score) for row in predictions[:3]] == [("und", 0.0)] * 3
    assert predictions[3].lang_pred in LANGUAGES and predictions[
        4
    ].score == pytest.approx(predictions[5].score)
    assert {(row.row, row.result, row["a.b"]) for row in predictions} == {
        ("extra",) * 3
    }
    assert model.identify(documents(spark, [])).collect() == []


def test_ties_resolve_to_first_language(spark):
    zero_network = BiGru(
        *[0 * weights for weights in BiGru.untrained(2, 2, np.random.default_rng(0))]
    )
    assert LanguageModel(["a", "b"], zero_network).identify(
        documents(spark, [(1, "word")])
    ).first()[2:4] == ("a", 0.5)


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = train(documents(spark, [], "text lang"))
    assert empty_model.identify(documents(spark, [(1, "word")])).first()[2:4] == (
        "und",
        0.0,
    )


def test_training_is_independent_of_row_order_and_partitioning(spark, model):
    retrained_model = train(
        documents(spark, (LABELLED_ROWS + INVALID_ROWS)[::-1], "text lang").repartition(
            5
        )
    )
    assert all(map(np.array_equal, retrained_model.network, model.network))


def test_accuracy_on_held_out_sample_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    held_out_df = document_languages(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
    count, accuracy = labelled_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert 250 < count < 400 and accuracy > 0.98
