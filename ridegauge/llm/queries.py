"""Queries that run each operator with production settings on a full table in a directory of `<name>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.llm.language import train_language_model
from ridegauge.llm.minhash import CirculantMinHash
from ridegauge.llm.mixing import mix_sources
from ridegauge.llm.neighbours import build_index
from ridegauge.llm.packing import chunk_documents, pack_chunks
from ridegauge.llm.quality import train_quality_model
from ridegauge.llm.secret_scan import find_secrets
from ridegauge.llm.sharding import assign_shards
from ridegauge.llm.text_duplicates import near_duplicates
from ridegauge.llm.tokens import read_vocabulary
from ridegauge.llm.vector_duplicates import near_duplicate_vectors
from ridegauge.sources.inputs import table_location

VOCABULARY_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `embeddings` or `conversations` table from `data_dir`."""
    return spark.read.parquet(table_location(data_dir, name))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on two thirds of them; `held_out` marks the rest."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions = train_language_model(documents.filter(~held_out)).identify(
        documents.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shards are balanced by row count."""
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), num_shards
    ).select(
        "doc_id",
        (F.zeroifnull(F.octet_length("text")).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is prose rather than junk, and whether to `keep` it."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return (
        train_quality_model(documents)
        .score(documents)
        .select("doc_id", "quality", "keep")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture with a flatter source distribution, returning one row per document draw."""
    sampled = mix_sources(read_corpus_table(spark, data_dir, "documents")).drawn
    return sampled.select("doc_id", "source", "epoch", "tokens", "weight", "progress")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of plaintext secrets, plus the `spans` of all secrets."""

    def format_spans(column: str) -> Column:
        return F.array_join(
            F.transform(column, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ","
        )

    def count_plaintext(kind: str) -> Column:
        return (
            F.size(F.filter("plain", lambda x: x.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    scanned = find_secrets(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scanned.withColumn(
        "plain", F.filter("secrets", lambda x: F.size(x.layers) == 0)
    ).select(
        "doc_id",
        *map(count_plaintext, ["assign", "access", "hex"]),
        F.sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Assign each embedding to a cluster of near-duplicate vectors."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold
    )


def document_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a cluster of near-duplicate texts."""
    return near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), CirculantMinHash(threshold)
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's placement in 4096-token sequences, with a checksum in place of its token ids."""
    return pack_chunks(
        token_chunk_checksums(read_corpus_table(spark, data_dir, "documents")).drop(
            "ids"
        ),
        SEQUENCE_TOKENS,
    )


def token_chunk_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Chunk the documents using the production vocabulary and add the checksum `ids_crc32`."""
    chunks = chunk_documents(
        documents,
        read_vocabulary(VOCABULARY_FILE, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_ID,
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def embedding_neighbours(
    spark: SparkSession, data_dir: str, stride: int = 50, k: int = 5
) -> DataFrame:
    """Find the `k` nearest other embeddings for each embedding whose id is a multiple of `stride`."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % stride == 0).select(
        F.col("vec_id").alias("query_id"), "embedding"
    )
    return build_index(embeddings).search(queries, k)
