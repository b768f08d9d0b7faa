"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Every stage
except the last preserves its input columns, including any extra ones. All stages process texts of any length
without truncation and return an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.llm.mixing import mix_sources
from ridegauge.llm.packing import pack_chunks
from ridegauge.llm.quality import train_quality_model
from ridegauge.llm.queries import (
    SEQUENCE_TOKENS,
    read_corpus_table,
    token_chunk_checksums,
)
from ridegauge.llm.rows import unpack_row, pack_row
from ridegauge.llm.secret_scan import redact_secrets
from ridegauge.llm.text_duplicates import drop_near_duplicates
from ridegauge.sources.scratch import materialize_with_cleanup, release


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the input documents and filter out those it rejects.

    Texts that are null or contain no words are dropped. Duplicate rows are either all kept or all dropped.
    """
    return train_quality_model(docs).filter(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a similarity of at least 0.8.

    The document with the lowest ID in each group is kept. Identical rows count as duplicates, but texts that
    are null or contain no words are never deduplicated.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded secrets, and adjust `n_chars` by the change in length. Nulls are preserved."""
    offset_df = docs.withColumn(
        "n_chars", F.col("n_chars") - F.zeroifnull(F.length("text"))
    )
    return redact_secrets(offset_df).withColumn(
        "n_chars", F.col("n_chars") + F.zeroifnull(F.length("text"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, returning one row each time a document is sampled.

    A null source is treated as its own source, and null text is treated as empty.
    """
    return unpack_row(
        mix_sources(docs.select(pack_row(), "doc_id", "text", "source")).drawn
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of token IDs to a training sequence and an offset within it.

    Every occurrence of a document is packed. Null or empty text produces only the end token.
    """
    return pack_chunks(token_chunk_checksums(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", drop_junk),
    ("minhash_near_dedup", drop_copies),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each output as Parquet for the next stage.

    When a stage completes, only its output is retained in the shared scratch directory.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        release(previous_docs)
    return docs
