"""Heuristic labelling functions that vote on whether a text is prose or junk, and the word features they use."""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from ridegauge.llm.texts import combined_hash, word_hashes

GOOD, ABSTAIN, JUNK = 1, 0, -1

# Bit flags for character classes. Uncased letters count as lower case.
LOWER, UPPER, DIGIT, PUNCTUATION, EXCLAMATION, SYMBOL = (1 << bit for bit in range(6))
_KIND_OF_CATEGORY = {
    "L": LOWER,
    "M": LOWER,
    "N": DIGIT,
    "P": PUNCTUATION,
    "Z": PUNCTUATION,
}
# Count repeats only within this many words, since late in a long text nearly every word has already occurred.
_RECENT_WORD_WINDOW = 100


class WordBatch:
    """Word-level features for a batch of texts, stored as flat arrays with one entry per word."""

    def __init__(self, texts: Sequence[bytes]):
        self.hashes, self.counts = word_hashes(texts)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.kinds, self.lengths = _kinds_and_lengths(texts)

        word_keys = combined_hash([self.owners, self.hashes])
        self.uses_before, gaps = _prior_occurrences(word_keys)
        self.stutters = gaps == 1
        self.repeats_recent = (gaps > 0) & (gaps <= _RECENT_WORD_WINDOW)
        prior_trigrams, _ = _prior_occurrences(
            combined_hash([np.roll(word_keys, 2), np.roll(word_keys, 1), word_keys])
        )
        self.ends_repeated_phrase = prior_trigrams > 0
        self.places = np.arange(len(word_keys)) - np.repeat(
            np.cumsum(self.counts) - self.counts, self.counts
        )

    def have(self, char_classes: int) -> np.ndarray:
        """Return a mask of the words containing a character from any of the given classes."""
        return self.kinds & char_classes > 0

    def ordinary(self) -> np.ndarray:
        """Return a mask of the words with a lower-case letter and no digits, exclamation marks or symbols."""
        return self.have(LOWER) & ~self.have(DIGIT | EXCLAMATION | SYMBOL)

    def share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words selected by `mask`."""
        return np.bincount(self.owners[mask], minlength=len(self.counts)) / np.maximum(
            self.counts, 1
        )

    def top_word_share(self) -> np.ndarray:
        """Return the fraction of each text's words that are repeats of its most frequent word."""
        max_repeats = np.zeros(len(self.counts), np.int64)
        np.maximum.at(max_repeats, self.owners, self.uses_before)
        return max_repeats / np.maximum(self.counts, 1)


@dataclass(frozen=True)
class Labeller:
    """A labelling function that votes when its metric is at or beyond the `good` or `junk` threshold.

    It abstains between the two thresholds and on texts with fewer than `least_words` words.
    """

    name: str
    measure: Callable[[WordBatch], np.ndarray]
    good: float
    junk: float
    least_words: int = 6

    def vote(self, words: WordBatch) -> np.ndarray:
        """Return `GOOD`, `JUNK` or `ABSTAIN` for each text."""
        scores = (self.measure(words) - self.good) / (self.junk - self.good)
        return np.select(
            [words.counts < self.least_words, scores <= 0, scores >= 1],
            [ABSTAIN, GOOD, JUNK],
            ABSTAIN,
        )


# These labellers overlap intentionally, because their accuracies are estimated solely from their agreement.
# They assume scripts with whitespace-delimited words.
PROSE_LABELLERS = (
    Labeller("symbols", lambda words: words.share(words.have(SYMBOL)), 0.05, 0.3),
    Labeller(
        "letterless", lambda words: words.share(~words.have(LOWER | UPPER)), 0.15, 0.35
    ),
    Labeller(
        "capitals",
        lambda words: words.share(words.have(UPPER) & ~words.have(LOWER)),
        0.1,
        0.4,
    ),
    Labeller(
        "exclamations", lambda words: words.share(words.have(EXCLAMATION)), 0.05, 0.3
    ),
    Labeller("ordinary_words", lambda words: words.share(words.ordinary()), 0.8, 0.6),
    Labeller(
        "function_words",
        lambda words: words.share(words.ordinary() & (words.lengths <= 3)),
        0.15,
        0.05,
        20,
    ),
    Labeller("stutters", lambda words: words.share(words.stutters), 0.1, 0.35),
    Labeller("top_word", WordBatch.top_word_share, 0.15, 0.3),
    Labeller(
        "repeated_words", lambda words: words.share(words.repeats_recent), 0.65, 0.8
    ),
    Labeller(
        "repeated_phrases",
        lambda words: words.share(words.ends_repeated_phrase),
        0.3,
        0.65,
    ),
)


def apply_labellers(labellers: Sequence[Labeller], words: WordBatch) -> np.ndarray:
    """Return the vote matrix, with shape (texts, labellers)."""
    return np.stack([labeller.vote(words) for labeller in labellers], axis=1).astype(
        np.int8
    )


def _classify_character(character: str) -> int:
    if character in " \t\n\v\f\r":
        return 0
    if character in "!#%&*/@\\_":
        return EXCLAMATION if character == "!" else SYMBOL
    return (
        UPPER
        if character.isupper()
        else _KIND_OF_CATEGORY.get(unicodedata.category(character)[0], SYMBOL)
    )


def _kinds_and_lengths(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(
        b" ".join([b"", *texts, b""]).decode(errors="replace").encode("utf-32-le"),
        np.uint32,
    )
    class_lookup = np.zeros(code_points.max() + 1, np.uint8)
    class_lookup[code_points] = 1
    distinct_code_points = np.flatnonzero(class_lookup)
    class_lookup[distinct_code_points] = [
        _classify_character(chr(code_point)) for code_point in distinct_code_points
    ]
    char_classes = class_lookup[code_points]
    starts, ends = (np.flatnonzero(np.diff(char_classes > 0)) + 1).reshape(-1, 2).T
    return np.bitwise_or.reduceat(char_classes, starts), ends - starts


def _prior_occurrences(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's number of earlier occurrences and its distance from the previous one (0 if none)."""
    order = np.argsort(values, kind="stable")
    ranks = np.arange(len(values))
    is_first = np.diff(values[order], prepend=np.uint64(0)) != 0
    prior_counts = np.empty_like(ranks)
    gaps = np.empty_like(ranks)
    prior_counts[order] = ranks - np.maximum.accumulate(ranks * is_first)
    gaps[order] = np.diff(order, prepend=0) * ~is_first
    return prior_counts, gaps
