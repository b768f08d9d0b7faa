"""Helpers for building small synthetic text and embedding datasets."""

import random
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Two synthetic languages, each defined as (syllables, stop words).
LANGUAGES = {
    "north": (
        "kra stor vik nd skj hul ter org bjø mar".split(),
        "og en til av".split(),
    ),
    "south": ("la mi cé zo pa ria no ción be lu".split(), "el de y su".split()),
}
# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """row result score lang_pred shard slot place id count position tokens epoch weight pool block turn key
ticket digest node component buckets family quality keep votes secrets leaf entry query cell rank item a.b""".split()


def generate_text(seed: object, n_words: int = 120, lang: str = "north") -> str:
    """Generate seeded random sentences in a synthetic language."""
    rng, (syllables, stop_words) = random.Random(f"{seed}"), LANGUAGES[lang]
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, n_words, 11)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in `text` with new ones."""
    rng = random.Random(f"{seed}")
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"new{rng.random()}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], columns: str = "text"
) -> DataFrame:
    """Create a DataFrame with `doc_id` and the given space-separated string columns."""
    schema = pa.schema(
        {"doc_id": pa.int64()} | dict.fromkeys(columns.split(), pa.string())
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def embeddings(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "vec_id"
) -> DataFrame:
    """Create a DataFrame from (ID, embedding) rows."""
    schema = pa.schema({id_column: pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add placeholder columns whose names collide with those used by the operators."""
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def pairwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the cosine similarity between each row of `left` and each row of `right`."""
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
