"""Group exact and near-duplicate documents using MinHash LSH.

Texts that share a MinHash bucket are candidates, and an edge is added only after comparing their full shingle
sets. Candidate pairs are never materialized:

1. Each candidate is compared with one anchor, the most representative text in its buckets. Matches form the
   anchor group (`family`). This resolves a near-duplicate cluster of any size in linear time.
2. Texts that land in a hot bucket only because of a shared passage are re-bucketed by their rare shingles.
3. Buckets that still contain multiple anchor groups are compared exhaustively. Their texts are split into blocks
   of bounded size, and a pair of blocks (a tile) is compared in one task if a bucket requires it.
"""

from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.llm.crowded_buckets import HOT_BUCKET_SIZE, prune_hot_buckets
from ridegauge.llm.duplicates import (
    content_digest,
    deduplicate_by_digest,
    tile_key_columns,
    with_component_id,
)
from ridegauge.llm.minhash import CirculantMinHash
from ridegauge.llm.rows import BROADCAST_MAX_BYTES, unpack_row, pack_row
from ridegauge.llm.texts import map_text_batches
from ridegauge.operators.joins import join_aggregate, with_join_hint
from ridegauge.operators.ordering import block_index, number_rows
from ridegauge.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

BLOCK_BYTES = 2 << 20
# Fixed overhead added to each text's byte size, which caps the number of short texts in a block.
_TEXT_OVERHEAD = 2048
_KEY_BYTES = 96


def near_duplicates(
    documents: DataFrame,
    minhash: CirculantMinHash = CirculantMinHash(),
    block_bytes: int = BLOCK_BYTES,
    hot_bucket_size: int = HOT_BUCKET_SIZE,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the document's connected component, and `kept` is true if it equals
    `doc_id`. A text that is null or has no words has no shingles and no edges. Rows are grouped by text only, so
    duplicate rows get the same result; a null id is the smallest only if its group has no other id. Long texts are
    not truncated, the similarity threshold is inclusive, other columns are ignored, and empty input returns no rows.

    `block_bytes` and `hot_bucket_size` control how candidates are distributed across tasks and never drop an edge.
    """
    signatures, groups, _ = _find_duplicate_groups(
        documents, minhash, block_bytes, hot_bucket_size
    )
    labelled = signatures.join(
        groups.select("digest", "component_id"), "digest", "left"
    )
    labelled = labelled.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )
    return labelled.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: CirculantMinHash = CirculantMinHash()
) -> DataFrame:
    """Keep exactly one row with the smallest id from each `near_duplicates` group, preserving all columns.

    Rows to keep are selected by digest, so a single join filters all documents. Only selected rows that are tied
    on both id and text are fetched separately and deduplicated.
    """
    signatures, groups, count = _find_duplicate_groups(
        documents, minhash, BLOCK_BYTES, HOT_BUCKET_SIZE
    )
    keep_counts, metrics = materialize_with_metrics(
        _count_rows_to_keep(signatures, groups, count), tied="count_if(winners > 1)"
    )
    release(signatures, groups)

    keyed = documents.select(pack_row(), "doc_id", content_digest(F.col("text")))
    keep_lookup = with_join_hint(
        keep_counts.withColumnRenamed("doc_id", "least_id"),
        count * _KEY_BYTES,
        BROADCAST_MAX_BYTES,
    )
    joined = keyed.join(keep_lookup, "digest", "left")
    deduplicated = joined.filter(
        "winners IS NULL OR (winners = 1 AND doc_id <=> least_id)"
    ).select("row")
    if metrics.tied:
        tied = _fetch_documents(keyed, keep_counts.filter("winners > 1"), metrics.tied)
        deduplicated = deduplicated.union(tied.dropDuplicates(["key"]).select("row"))
    return unpack_row(deduplicated)


def _count_rows_to_keep(
    signatures: DataFrame, groups: DataFrame, count: int
) -> DataFrame:
    """Return each grouped text's `digest`, smallest `doc_id`, and number of rows eligible to be kept (`winners`)."""
    canonical_keys = (
        groups.filter("doc_id <=> component_id")
        .groupBy("component", "doc_id")
        .agg(F.min("digest").alias("digest"))
    )
    canonical_counts = (
        _fetch_documents(signatures, canonical_keys, count)
        .groupBy("key.digest")
        .count()
    )
    return groups.join(canonical_counts, "digest", "left").select(
        "digest", "doc_id", F.zeroifnull("count").alias("winners")
    )


def _find_duplicate_groups(
    documents: DataFrame,
    minhash: CirculantMinHash,
    block_bytes: int,
    hot_bucket_size: int,
) -> tuple[DataFrame, DataFrame, int]:
    """Return per-row signatures, component labels for distinct duplicate or candidate texts, and those texts' count."""
    minhash = replace(
        minhash
    )  # A fresh copy has no cached permutations to serialize with every task.
    sketch = map_text_batches(
        minhash.sketch, "n_shingles bigint, buckets array<bigint>"
    ).alias("sketch")
    keyed = documents.select("doc_id", "text", content_digest(F.col("text")))
    signatures = materialize(
        keyed.select("doc_id", "digest", sketch).select("doc_id", "digest", "sketch.*")
    )
    nodes = materialize(
        deduplicate_by_digest(signatures.filter("n_shingles > 0"), "doc_id")
    )

    candidates, count = materialize_with_count(_find_candidates(nodes))
    texts = _fetch_documents(
        keyed, candidates.select("doc_id", "digest", "node"), count
    )
    texts = materialize(
        texts.select(
            "node", F.col("text").cast("string").cast("binary").alias("text")
        ).distinct()
    )
    anchor_groups = materialize(_assign_anchor_groups(candidates, texts, minhash))
    members = _explode_buckets(anchor_groups, "company", "family", "anchor", "size")
    members = prune_hot_buckets(members, texts, minhash, hot_bucket_size)
    edges = anchor_groups.select("node", F.col("family").alias("other"))
    edges = edges.union(_link_anchor_groups(members, texts, minhash, block_bytes))

    grouped = nodes.filter("copies > 1").select("node", "doc_id", "digest")
    grouped = grouped.union(candidates.select("node", "doc_id", "digest")).distinct()
    groups, count = materialize_with_count(with_component_id(grouped, edges, "doc_id"))
    release(nodes, candidates, texts, anchor_groups)
    return signatures, groups, count


def _fetch_documents(
    keyed: DataFrame, lookup_keys: DataFrame, key_count: int
) -> DataFrame:
    """Join documents to `lookup_keys` on `doc_id` and `digest`. Small key sets are broadcast to avoid a shuffle."""
    keyed, lookup_keys = (
        df.withColumn("key", F.struct("doc_id", "digest")).drop("doc_id", "digest")
        for df in (keyed, lookup_keys)
    )
    return keyed.join(
        with_join_hint(lookup_keys, key_count * _KEY_BYTES, BROADCAST_MAX_BYTES), "key"
    )


def _explode_buckets(nodes: DataFrame, *columns: str) -> DataFrame:
    return nodes.select("node", *columns, F.explode("buckets").alias("bucket"))


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with their shared `buckets` and the sum of those bucket sizes as `company`."""
    members = _explode_buckets(nodes)
    shared_buckets, count = materialize_with_count(
        members.groupBy("bucket").count().filter("count > 1")
    )
    members = members.join(
        with_join_hint(shared_buckets, count * _KEY_BYTES, BROADCAST_MAX_BYTES),
        "bucket",
    )
    node_buckets = members.groupBy("node").agg(
        F.collect_list("bucket").alias("buckets"), F.sum("count").alias("company")
    )
    return node_buckets.join(nodes.select("node", "doc_id", "digest"), "node")


def _assign_anchor_groups(
    candidates: DataFrame, texts: DataFrame, minhash: CirculantMinHash
) -> DataFrame:
    """Add each candidate's `size`, `anchor` and `family` (the anchor if the texts are similar, else its own node)."""

    @F.arrow_udf("boolean")
    def matches_anchor(candidate_texts: pa.Array, anchor_texts: pa.Array) -> pa.Array:
        pairs = (
            (text.as_py(), anchor.as_py())
            for text, anchor in zip(candidate_texts, anchor_texts)
        )
        return pa.array(
            [
                a == b or minhash.are_similar(minhash.shingles(a), minhash.shingles(b))
                for a, b in pairs
            ]
        )

    members = _explode_buckets(candidates, "company")
    leaders = members.groupBy("bucket").agg(
        F.max(F.struct("company", "node")).alias("leader")
    )
    anchors = (
        join_aggregate(members, leaders, ["bucket"])
        .groupBy("node")
        .agg(F.max("leader")["node"].alias("anchor"))
    )
    paired = anchors.join(texts, "node").join(
        texts.toDF("anchor", "anchor_text"), "anchor"
    )
    anchor_group = F.when(
        matches_anchor("text", "anchor_text"), F.col("anchor")
    ).otherwise(F.col("node"))
    assignments = paired.select(
        "node", "anchor", anchor_group.alias("family"), F.length("text").alias("size")
    )
    return candidates.select("node", "buckets", "company").join(assignments, "node")


def _link_anchor_groups(
    members: DataFrame, texts: DataFrame, minhash: CirculantMinHash, block_bytes: int
) -> DataFrame:
    main_group = F.max_by("family", "company").alias("main_family")
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(main_group, (F.min("family") < F.max("family")).alias("is_mixed"))
        .filter("is_mixed")
    )
    membership = F.struct(
        "bucket", (F.col("family") != F.col("main_family")).alias("is_stray")
    )
    unresolved = join_aggregate(members, mixed_buckets, ["bucket"]).groupBy(
        "node", "family", "anchor", "size"
    )
    unresolved = unresolved.agg(F.collect_list(membership).alias("places"))

    # Sort by anchor to co-locate related texts, so most buckets fall within a single block.
    sort_keys = [
        "anchor",
        F.col("family") == F.col("anchor"),
        F.array_min("places.bucket"),
        "node",
    ]
    assigned = number_rows(
        unresolved, [], sort_keys, weight=F.col("size") + _TEXT_OVERHEAD
    )
    block = block_index(F.col("position"), block_bytes).alias("block")
    assigned = assigned.select("node", "family", block, F.inline("places"))
    blocks = materialize(
        assigned.select(
            "bucket", F.col("block").alias("other_block"), "is_stray"
        ).distinct()
    )

    # Every unresolved pair includes a text outside its bucket's main group, so that group needs no self-join.
    block_pairs = assigned.filter("is_stray").join(blocks.drop("is_stray"), "bucket")
    block_pairs = block_pairs.union(
        assigned.filter("NOT is_stray").join(
            blocks.filter("is_stray").drop("is_stray"), "bucket"
        )
    )
    tile_members = block_pairs.select(
        "node", "family", "block", "other_block"
    ).distinct()
    tiles = (
        tile_members.withColumns(tile_key_columns(F.col("other_block")))
        .join(texts, "node")
        .groupBy("low", "high")
    )
    return tiles.applyInArrow(
        lambda tile: minhash.link_tile(tile), "node bigint, other bigint"
    )
