"""Language identification with a byte-level recurrent network and mean pooling per document."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.llm.adam import minimise
from ridegauge.llm.gru import PAD, BiGru
from ridegauge.llm.rows import uniform, with_struct_fields
from ridegauge.llm.texts import map_text_batches

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_TRAINING_WINDOW, _TRAINING_BATCH = 48, 128
_READING_WINDOW, _READING_BATCH = 256, 900
_SPANS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification network and its class labels.

    Each text is processed in full, in consecutive windows. The hidden state resets for each window, so windows
    can be batched into one matrix multiplication and a text's result is independent of the rest of the batch.
    """

    languages: Sequence[str]
    network: BiGru

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add `lang_pred`, its probability `score`, and a `lang_shares` map of all language probabilities.

        Probabilities are averaged over all bytes of a document. Only `text` is read. A text that is null or has
        no letters gets `und` with score 0, and ties go to the language that sorts first. Duplicate rows get the
        same prediction, other columns pass through unless overwritten, and empty input produces empty output.
        """
        result = map_text_batches(
            self._pooled,
            "lang_pred string, score double, lang_shares map<string, double>",
        )
        return with_struct_fields(
            documents, result, ["lang_pred", "score", "lang_shares"]
        )

    def segment(self, documents: DataFrame) -> DataFrame:
        """Add `lang_spans`: runs of characters with the same predicted language, as `start`, `end` and `lang`.

        Offsets are in code points, `end` is exclusive, and the spans cover the text. An `und` text has no spans.
        """
        spans = map_text_batches(
            lambda texts: pa.array([self._spans(text) for text in texts], _SPANS_TYPE),
            "array<struct<start: bigint, end: bigint, lang: string>>",
        )
        return documents.withColumn("lang_spans", spans)

    def _pooled(self, texts: list[bytes]) -> pa.Array:
        windows, text_indices = _split_into_windows(texts, _READING_WINDOW)
        totals = np.zeros((len(texts), len(self.languages)))
        for batch, probabilities in self._read(windows):
            np.add.at(
                totals,
                text_indices[batch],
                probabilities.sum(axis=1, dtype=np.float64).T,
            )
        lang_probs = [
            (
                dict(zip(self.languages, (total / total.sum()).tolist()))
                if self._can_tell(text)
                else {}
            )
            for text, total in zip(texts, totals)
        ]
        columns = {
            "lang_pred": pa.array(
                [max(row, key=row.get, default=UNDETERMINED) for row in lang_probs],
                pa.string(),
            ),
            "score": pa.array(
                [max(row.values(), default=0.0) for row in lang_probs], pa.float64()
            ),
            "lang_shares": pa.array(lang_probs, pa.map_(pa.string(), pa.float64())),
        }
        return pa.record_batch(columns).to_struct_array()

    def _spans(self, text: bytes) -> list[tuple[int, int, str]]:
        if not self._can_tell(text):
            return []
        windows, _ = _split_into_windows([text], _READING_WINDOW)
        byte_labels = np.concatenate(
            [probs.argmax(axis=0).T.ravel() for _, probs in self._read(windows)]
        )
        is_leading_byte = np.frombuffer(text, np.uint8) & 0xC0 != 0x80
        labels = byte_labels[: len(text)][is_leading_byte]
        boundaries = [0, *(np.flatnonzero(np.diff(labels)) + 1), len(labels)]
        return [
            (start, end, self.languages[labels[start]])
            for start, end in pairwise(boundaries)
        ]

    def _read(self, windows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, len(windows), _READING_BATCH):
            batch = slice(start, start + _READING_BATCH)
            yield batch, self.network.probabilities(windows[batch])

    def _can_tell(self, text: bytes) -> bool:
        return list(self.languages) != [UNDETERMINED] and any(
            map(str.isalpha, text.decode(errors="ignore"))
        )


def train_language_model(
    labelled_df: DataFrame,
    sample_windows: int = 40_000,
    hidden_size: int = 12,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train on `text` and `lang`, skipping rows missing either. With no usable rows, the model always predicts `und`.

    At most `sample_windows` 48-byte windows are collected, sampled at random offsets and roughly balanced across
    languages. Training is deterministic for the same rows and seed, regardless of row order or partitioning.
    Raises `ValueError` if there are more than `MAX_LANGUAGES` labels.
    """
    sample = _sample_training_windows(labelled_df, sample_windows, seed)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    if not len(sample):
        return LanguageModel([UNDETERMINED], BiGru.untrained(1, 1, rng))
    network = BiGru.untrained(hidden_size, len(languages), rng)
    windows, _ = _split_into_windows(sample["window"].to_pylist(), _TRAINING_WINDOW)

    def compute_batch_gradient() -> BiGru:
        batch = rng.integers(len(windows), size=_TRAINING_BATCH)
        return network.gradient(windows[batch], labels[batch])

    minimise(network, compute_batch_gradient, steps, rate=0.06)
    return LanguageModel(languages.tolist(), network)


def _sample_training_windows(df: DataFrame, max_windows: int, seed: int) -> pa.Table:
    text = F.col("text").cast("string").cast("binary")
    lang = F.col("lang").cast("string")
    df = df.select("doc_id", text.alias("text"), lang.alias("lang")).filter(
        F.col("lang").isNotNull()
    )
    counts = df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    windows_per_text = F.lit(0.0)
    if counts:
        rates = [
            F.lit(item)
            for label, num_texts in counts
            for item in (label, max_windows / len(counts) / num_texts)
        ]
        windows_per_text = F.create_map(*rates)[F.col("lang")]
    sampled_df = (
        df.filter(F.length("text") > 0)
        .withColumn("ticket", uniform(F.lit(seed), "doc_id", "text"))
        .withColumn("draws", F.floor(windows_per_text + F.col("ticket")))
        .filter(F.col("draws") > 0)
        .withColumn("draw", F.explode(F.sequence(F.lit(1), "draws")))
        .withColumn("place", uniform("ticket", "draw"))
    )
    start = (F.col("place") * F.length("text")).cast("int") + 1
    window = F.substring("text", start, _TRAINING_WINDOW).alias("window")
    return (
        sampled_df.select(F.xxhash64("place").alias("turn"), "lang", window)
        .orderBy("turn", "lang")
        .limit(max_windows)
        .toArrow()
    )


def _split_into_windows(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return windows of `width` bytes and the text index of each window. Each text's last window is padded."""
    window_counts = np.array([-(-len(text) // width) for text in texts], np.int64)
    symbols = np.full(window_counts.sum() * width, PAD, np.int16)
    for text, start in zip(texts, (np.cumsum(window_counts) - window_counts) * width):
        symbols[start : start + len(text)] = np.frombuffer(text, np.uint8)
    return symbols.reshape(-1, width), np.repeat(np.arange(len(texts)), window_counts)
