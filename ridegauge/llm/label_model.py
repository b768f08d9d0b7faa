"""Estimate labeller accuracies from their agreement, without ground truth labels.

Implements the two-class model of Dawid and Skene, "Maximum likelihood estimation of observer error-rates using
the EM algorithm" (1979). Abstentions are ignored.
"""

from dataclasses import dataclass

import numpy as np

from ridegauge.llm.labellers import GOOD, JUNK

# Priors and their strength as a pseudocount of documents: most texts are good, and a labeller rarely rejects
# a good text but detects only some kinds of junk. The priors also prevent label switching.
_GOOD_SHARE = 0.8
_ACCURACY_ON_GOOD = 0.98
_ACCURACY_ON_JUNK = 0.5
_BELIEF = 4.0


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts and each labeller's accuracy on good and junk texts."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good for each row of votes."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_junk))
        junk_vote_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_junk)
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_vote_weights
            + (votes == JUNK) @ junk_vote_weights
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-9, max_iter: int = 1000
) -> LabelModel:
    """Fit the model by expectation-maximisation over distinct rows of votes, weighted by their text `counts`."""

    def estimate_rate(successes, trials, prior):
        return (successes + _BELIEF * prior) / (trials + _BELIEF)

    def maximise(good_counts: np.ndarray, junk_counts: np.ndarray) -> LabelModel:
        return LabelModel(
            estimate_rate(
                good_counts.sum(), good_counts.sum() + junk_counts.sum(), _GOOD_SHARE
            ),
            estimate_rate(
                good_counts @ voted_good,
                good_counts @ (voted_good | voted_junk),
                _ACCURACY_ON_GOOD,
            ),
            estimate_rate(
                junk_counts @ voted_junk,
                junk_counts @ (voted_good | voted_junk),
                _ACCURACY_ON_JUNK,
            ),
        )

    voted_good = votes == GOOD
    voted_junk = votes == JUNK
    model = maximise(np.zeros(len(votes)), np.zeros(len(votes)))
    for _ in range(max_iter):
        posterior = model.posterior(votes)
        model = maximise(counts * posterior, counts * (1 - posterior))
        if np.abs(model.posterior(votes) - posterior).max(initial=0) < tolerance:
            break
    return model


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
