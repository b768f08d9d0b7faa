"""A weakly supervised quality classifier that needs no labelled documents.

Heuristic labellers vote on every document, a label model turns the votes into probabilities, and those train a
linear scorer on hashed features, which also covers documents where the labellers abstain or disagree.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.llm.adam import minimise
from ridegauge.llm.label_model import LabelModel, fit_label_model, sigmoid
from ridegauge.llm.labellers import (
    PROSE_LABELLERS,
    Labeller,
    WordBatch,
    apply_labellers,
)
from ridegauge.llm.rows import uniform
from ridegauge.llm.texts import combined_hash, map_text_batches, iter_text_batches

NUM_FEATURES = 1 << 16
# Each labeller has three possible votes, so this bounds the number of vote patterns collected to the driver.
MAX_LABELLERS = 12

_TEXTS_PER_TRAINER = 2048
_TRAINING_STEPS, _RIDGE = 100, 1e-5
# Smoothing term added to the word count when averaging features, so very short texts are only weak evidence.
_PRIOR_WORDS = 4


@dataclass(frozen=True)
class QualityModel:
    """The fitted label model and the scorer's weights: one per hashed feature, followed by the bias."""

    label_model: LabelModel
    weights: np.ndarray

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `quality`, the probability that the full text is good, and `keep`, true if it is at least `threshold`.

        A text that is null or has no words scores 0. Identical texts score the same, whatever their length. Other
        columns pass through unless an output column replaces them, and an empty input yields an empty result.
        """
        scored = documents.withColumn(
            "quality", map_text_batches(self._probabilities, "double")
        )
        return scored.withColumn("keep", F.col("quality") >= threshold)

    def filter(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents that `score` would keep, without adding columns."""
        return documents.filter(
            map_text_batches(self._probabilities, "double") >= threshold
        )

    def _probabilities(self, texts: list[bytes]) -> pa.Array:
        words = WordBatch(texts)
        weight_sums = np.bincount(
            words.owners, self.weights[_extract_features(words)].sum(axis=0), len(texts)
        )
        return pa.array(
            sigmoid(self.weights[-1] + weight_sums / (words.counts + _PRIOR_WORDS))
            * (words.counts > 0)
        )


def train_quality_model(
    documents: DataFrame,
    labellers: Sequence[Labeller] = PROSE_LABELLERS,
    sample_size: int = 8192,
    seed: int = 0,
) -> QualityModel:
    """Fit the label model on the votes for all documents, and the scorer on about `sample_size` full texts.

    Duplicate texts add no evidence and count once. The scorer is fitted on partitions of the sample, and the weights
    are averaged. Only `text` is read. If the training data has no words, every text with words scores 0.5.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"there must be 1 to {MAX_LABELLERS} labellers")
    texts = documents.select(F.col("text").cast("string")).withColumn(
        "ticket", uniform(F.lit(seed), "text")
    )
    vote_pattern = map_text_batches(
        lambda batch: pa.array(
            map(bytes, apply_labellers(labellers, WordBatch(batch))), pa.binary()
        ),
        "binary",
    )
    pattern_counts = (
        texts.select("ticket", vote_pattern.alias("votes"))
        .groupBy("votes")
        .agg(F.count_distinct("ticket"))
    )
    patterns = sorted(pattern_counts.collect())
    votes = np.frombuffer(
        b"".join(pattern for pattern, _ in patterns), np.int8
    ).reshape(-1, len(labellers))
    counts = np.array([count for _, count in patterns], np.int64)
    label_model = fit_label_model(votes, counts)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            for words in map(WordBatch, iter_text_batches(batch["text"])):
                examples += _build_examples(
                    words, label_model.posterior(apply_labellers(labellers, words))
                )
        if examples:
            examples.sort(
                key=lambda example: (
                    example.features.tobytes(),
                    example.values.tobytes(),
                )
            )
            yield pa.record_batch({"weights": [_fit_scorer(examples).tobytes()]})

    num_distinct = int(counts.sum())
    num_trainers = max(1, ceil(min(num_distinct, sample_size) / _TEXTS_PER_TRAINER))
    sample = texts.filter(F.col("ticket") * num_distinct < sample_size).distinct()
    sample = sample.select(
        "text", F.pmod(F.xxhash64("ticket"), F.lit(num_trainers)).alias("trainer")
    )
    weight_rows = sorted(
        sample.groupBy("trainer").applyInArrow(train, "weights binary").collect()
    )
    weights = [np.frombuffer(row.weights) for row in weight_rows] or [
        np.zeros(NUM_FEATURES + 1)
    ]
    return QualityModel(label_model, np.mean(weights, axis=0))


class _Example(NamedTuple):
    features: np.ndarray
    values: np.ndarray
    label: float


def _extract_features(words: WordBatch) -> np.ndarray:
    """Return hashed features by (family, word): word identity, shape, character-class bigram and repetition flags."""
    previous_kinds = np.roll(words.kinds, 1) * (words.places > 0)
    families = (
        [words.hashes],
        [words.kinds, np.frexp(words.lengths)[1]],
        [words.kinds, previous_kinds],
        [words.stutters, words.repeats_recent, words.ends_repeated_phrase],
    )
    hashes = [
        combined_hash([np.full(len(words.hashes), tag), *parts])
        for tag, parts in enumerate(families, 2)
    ]
    return (np.stack(hashes) % NUM_FEATURES).astype(np.int64)


def _build_examples(words: WordBatch, labels: np.ndarray) -> Iterator[_Example]:
    features_by_text = np.split(
        _extract_features(words), np.cumsum(words.counts)[:-1], axis=1
    )
    for text_features, word_count, label in zip(features_by_text, words.counts, labels):
        if word_count:
            features, feature_counts = np.unique(text_features, return_counts=True)
            yield _Example(
                features, feature_counts / (word_count + _PRIOR_WORDS), label
            )


def _fit_scorer(examples: Sequence[_Example]) -> np.ndarray:
    """Fit an L2-regularised logistic regression on soft labels."""
    features = np.concatenate([example.features for example in examples])
    values = np.concatenate([example.values for example in examples])
    labels = np.array([example.label for example in examples])
    sizes = np.array([len(example.features) for example in examples])
    weights = np.zeros(NUM_FEATURES + 1)

    def compute_gradient() -> list[np.ndarray]:
        logits = weights[-1] + np.add.reduceat(
            weights[features] * values, np.cumsum(sizes) - sizes
        )
        errors = (sigmoid(logits) - labels) / len(labels)
        weight_grads = (
            np.bincount(features, np.repeat(errors, sizes) * values, NUM_FEATURES)
            + _RIDGE * weights[:-1]
        )
        return [np.append(weight_grads, errors.sum())]

    minimise([weights], compute_gradient, _TRAINING_STEPS, rate=0.5)
    return weights
