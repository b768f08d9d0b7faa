"""End-to-end pipeline tests on a synthetic corpus with low-quality text, duplicates and fake credentials."""

import base64
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from ridegauge.llm.queries import END_ID, VOCABULARY_FILE
from ridegauge.llm.tokens import pack_ids, read_vocabulary
from ridegauge.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

ENCODED_SECRET = base64.b64encode(b"password=made-up-value-1").decode()
CLEAN_DOCS = [
    (i, generate_text(i), "north", "web" if i % 5 else "books") for i in range(100)
]
EDGE_CASE_DOCS = [
    (100, generate_text("long", 5000), None, "web"),
    (None, generate_text("no id"), "north", None),
]
DOCS_WITH_SECRETS = [
    (
        101,
        f"{generate_text('leak')} {ENCODED_SECRET} {generate_text('more')}",
        "north",
        "books",
    )
]
DUPLICATE_DOCS = [
    (200, generate_text(0), "north", "web"),
    (201, replace_random_words(generate_text(1), 1, 2), "north", "web"),
    CLEAN_DOCS[2],
]
LOW_QUALITY_DOCS = [
    (300 + i, generate_text(f"junk {i}").replace(" ", "$$$ "), "north", "web")
    for i in range(12)
]
LOW_QUALITY_DOCS += [(320, None, None, None), (321, "", "north", "web")]


@pytest.fixture(scope="module")
def corpus(spark):
    docs_df = documents(
        spark,
        CLEAN_DOCS
        + EDGE_CASE_DOCS
        + DOCS_WITH_SECRETS
        + DUPLICATE_DOCS
        + LOW_QUALITY_DOCS,
        "text lang source",
    )
    return with_conflicting_columns(
        docs_df.withColumn("n_chars", F.length("text").cast("long"))
    )


@pytest.fixture(scope="module")
def after(spark, corpus) -> dict[str, list]:
    """Run the stages in order and return their output rows, keyed by stage name."""
    docs_df, results = corpus, {}
    for name, stage in STAGES:
        assert docs_df.dtypes == corpus.dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        results[name] = docs_df.collect()
    return results


def test_filters_low_quality_documents_then_deduplicates(after):
    assert Counter(row[:4] for row in after["quality_classifier"]) == Counter(
        CLEAN_DOCS + EDGE_CASE_DOCS + DOCS_WITH_SECRETS + DUPLICATE_DOCS
    )
    assert Counter(row[:4] for row in after["minhash_near_dedup"]) == Counter(
        CLEAN_DOCS + EDGE_CASE_DOCS + DOCS_WITH_SECRETS
    )


def test_only_the_secret_is_redacted(after):
    redacted = (
        101,
        DOCS_WITH_SECRETS[0][1].replace(ENCODED_SECRET, "[REDACTED]"),
        "north",
        "books",
    )
    assert Counter(row[:4] for row in after["secret_scan"]) == Counter(
        [*CLEAN_DOCS, *EDGE_CASE_DOCS, redacted]
    )
    assert all(row.n_chars == len(row.text) for row in after["secret_scan"])


def test_mixing_downsamples_large_source_and_upsamples_small_sources(after):
    input_counts, mixed_counts = (
        Counter(row.source for row in after[stage])
        for stage in ("secret_scan", "source_mixing")
    )
    assert (
        mixed_counts["web"] < input_counts["web"]
        and mixed_counts["books"] > input_counts["books"]
        and mixed_counts[None] > 1
    )
    assert set(after["source_mixing"]) <= set(after["secret_scan"])


def test_packing_preserves_tokens_of_every_sampled_document(after):
    tokenizer = Tokenizer.from_str(read_vocabulary(VOCABULARY_FILE))
    expected = Counter()
    for row in after["source_mixing"]:
        ids = pack_ids(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, END_ID]
        )
        expected.update(
            (row.doc_id, ids[offset : offset + 4 * 4096])
            for offset in range(0, len(ids), 4 * 4096)
        )
    assert (
        Counter((row.doc_id, bytes(row.ids)) for row in after["best_fit_packing"])
        == expected
    )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("minhash_near_dedup", [None, 1, 2]),
        ("secret_scan", [None, 1, 2, 2]),
        ("source_mixing", [None, 1, 2, 2]),
        ("best_fit_packing", [None, 1, 2, 2]),
    ],
)
def test_downstream_stages_handle_rows_normally_filtered_upstream(spark, name, ids):
    raw_df = documents(
        spark, [(None,), (1, ""), (2, "same"), (2, "same")], "text lang source"
    )
    docs_df = with_conflicting_columns(
        raw_df.withColumn("n_chars", F.lit(None).cast("long"))
    )
    assert Counter(
        row.doc_id for row in dict(STAGES)[name](spark, docs_df, "").collect()
    ) == Counter(ids)


def test_empty_corpus_returns_no_rows_and_leaves_only_final_checkpoint(
    spark, corpus, tmp_path
):
    corpus.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("ridegauge-*"))
    assert run(spark, str(tmp_path)).collect() == []
    assert len(set(checkpoint_dir.glob("ridegauge-*")) - existing_paths) == 1
