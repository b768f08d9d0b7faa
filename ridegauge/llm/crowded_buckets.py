"""Prune hot MinHash buckets, where dissimilar texts collide because they share a passage.

Uses prefix filtering: with shingles sorted by ascending frequency, the prefixes of two similar texts must overlap
(Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning", 2006). A text whose
prefix has only rare shingles can therefore be removed from hot buckets and compared with just the few other texts
that contain those shingles. No similar pair is lost.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.llm.minhash import CirculantMinHash
from ridegauge.llm.rows import BROADCAST_MAX_BYTES
from ridegauge.llm.texts import map_text_batches
from ridegauge.operators.joins import with_join_hint
from ridegauge.sources.scratch import materialize, materialize_with_count

HOT_BUCKET_SIZE = 256
_ROW_BYTES = 96


def prune_hot_buckets(
    members_df: DataFrame,
    texts_df: DataFrame,
    minhash: CirculantMinHash,
    crowd_size: int,
) -> DataFrame:
    """Return `members_df` with hot buckets pruned, such that similar texts that shared a bucket still share one.

    `members_df` has `node`, `bucket` and node attributes, including `family` and `anchor`. `texts_df` has each
    node's `text`. A bucket is hot if more than `crowd_size` of its texts did not match their anchors, and a
    shingle is rare if it occurs in at most that many texts from hot buckets.
    """
    unmatched_counts_df = (
        members_df.filter("family != anchor").groupBy("bucket").count()
    )
    hot_buckets_df, num_hot_buckets = materialize_with_count(
        unmatched_counts_df.filter(F.col("count") > crowd_size)
    )
    if not num_hot_buckets:
        return members_df
    hot_buckets_df = with_join_hint(
        hot_buckets_df, num_hot_buckets * _ROW_BYTES, BROADCAST_MAX_BYTES
    )
    hot_members_df, other_members_df = (
        members_df.join(hot_buckets_df, "bucket", how)
        for how in ("left_semi", "left_anti")
    )
    nodes_df = _materialize_join_side(hot_members_df.drop("bucket").distinct())
    prefixes_df = materialize(
        _prefix_posting_lists(
            texts_df.join(nodes_df, "node", "left_semi"), minhash, crowd_size
        )
    )

    retained_df = hot_members_df.join(
        prefixes_df.filter("is_last"), "node", "left_anti"
    )
    rebucketed_df = (
        prefixes_df.filter("holders > 1")
        .selectExpr("node", "circle AS bucket")
        .join(nodes_df, "node")
    )
    return other_members_df.unionByName(retained_df).unionByName(rebucketed_df)


def _prefix_posting_lists(
    texts_df: DataFrame, minhash: CirculantMinHash, max_doc_frequency: int
) -> DataFrame:
    """Return the posting lists of each node's rare prefix shingles; `is_last` marks the list that ends the prefix.

    `circle` identifies a posting list (the set of texts containing a shingle), and `holders` is its size. Shingles
    with the same posting list are ranked consecutively and collapsed into one row.
    """

    def hash_shingles(batch: list[bytes]) -> pa.Array:
        return pa.array(
            [hashes.view(np.int64) for hashes in minhash.shingle_hashes(batch)],
            pa.list_(pa.int64()),
        )

    shingle_sets_df = texts_df.select(
        "node", map_text_batches(hash_shingles, "array<bigint>").alias("shingles")
    )
    shingle_sets_df = shingle_sets_df.withColumn("n_shingles", F.size("shingles"))
    postings_df = shingle_sets_df.select(
        "node", "n_shingles", F.explode("shingles").alias("shingle")
    )
    posting_lists_df = (
        postings_df.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"), F.bit_xor(F.xxhash64("node")).alias("circle")
        )
        .filter(F.col("holders") <= max_doc_frequency)
        .groupBy("circle", "holders")
        .agg(F.min("shingle").alias("shingle"), F.count("*").alias("weight"))
    )

    frequency_window = Window.partitionBy("node").orderBy(
        "holders", F.desc("weight"), "circle"
    )
    # Maximum number of a text's shingles that a similar text can lack. The epsilon allows for rounding error.
    max_missing = (1 - minhash.threshold) * F.col("n_shingles") + 1e-6
    return (
        postings_df.join(_materialize_join_side(posting_lists_df), "shingle")
        .withColumn("passed", F.sum("weight").over(frequency_window))
        .filter(F.col("passed") - F.col("weight") <= max_missing)
        .select(
            "node",
            "circle",
            "holders",
            (F.col("passed") > max_missing).alias("is_last"),
        )
    )


def _materialize_join_side(df: DataFrame) -> DataFrame:
    materialized_df, num_rows = materialize_with_count(df)
    return with_join_hint(materialized_df, num_rows * _ROW_BYTES, BROADCAST_MAX_BYTES)
