"""Tests for the Feistel permutation and the shard assignment built on it."""

import struct
from collections import Counter
from math import ceil, sqrt

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from ridegauge.llm.feistel import ROUNDS, permute_index, unpermute_index
from ridegauge.llm.sharding import ShardLayout, assign_shards, write_shards
from tests.llm.corpus import documents, with_conflicting_columns


def reference_permute(index: int, size: int, key: int) -> int:
    """Permute an index in plain Python. Spark hashes multiple values by seeding each hash with the previous digest."""
    radix = ceil(sqrt(size))
    while True:
        left, right = divmod(index, radix)
        for round_index in range(ROUNDS):
            digest = 42
            for value in (
                struct.pack("<i", key),
                struct.pack("<i", round_index),
                struct.pack("<q", right),
            ):
                digest = xxhash.xxh64_intdigest(value, digest)
            left, right = right, (left + digest - (digest >> 63 << 64)) % radix
        if (index := left * radix + right) < size:
            return index


@pytest.mark.parametrize("size", [1, 2, 5, 64, 65, 1090])
def test_permutation_matches_cycle_walking_reference_and_is_invertible(spark, size):
    permuted_df = spark.range(size).withColumn(
        "place", permute_index(F.col("id"), size, F.lit(7))
    )
    rows = permuted_df.withColumn(
        "back", unpermute_index(F.col("place"), size, F.lit(7))
    ).collect()
    assert rows == [
        (index, reference_permute(index, size, 7), index) for index in range(size)
    ]
    assert sorted(row.place for row in rows) == list(range(size))


def test_permutes_single_index_in_trillion_row_domain(spark):
    size = 10**12 + 1
    permuted_df = spark.range(size - 1, size).select(
        permute_index(F.col("id"), size, F.lit(3))
    )
    assert permuted_df.first()[0] == reference_permute(size - 1, size, 3)


def test_shards_are_balanced_shuffled_and_deterministic(spark, many_tasks):
    docs_df = documents(spark, [(3 * i - 100, f"text {i}") for i in range(1003)])
    assigned = sorted(assign_shards(docs_df, 8, seed=5).collect())
    positions = [(row.row_number, 8 * row.slot + row.shard) for row in assigned]
    assert positions == [
        (index, reference_permute(index, 1003, 5)) for index in range(1003)
    ]
    assert set(Counter(row.shard for row in assigned).values()) == {125, 126}
    assert abs(np.corrcoef([row.slot for row in assigned], range(1003))[0, 1]) < 0.1
    assert (
        sorted(assign_shards(docs_df.repartition(7), 8, seed=5).collect()) == assigned
    )


def test_edge_case_rows_get_unique_slots(spark, many_tasks):
    rows = [
        (None, None),
        (None, "a"),
        (1, ""),
        (2, "long " * 200_000),
        *[(3, "same")] * 40,
        (3, "other"),
        (4, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "unhashable", F.expr("map('a', doc_id)")
    )
    assigned = assign_shards(docs_df, 4).collect()
    assert Counter(row[:2] for row in assigned) == Counter(rows)
    assert sorted(4 * row.slot + row.shard for row in assigned) == list(
        range(len(rows))
    )
    assert {row.row_number for row in assigned if row.doc_id is None} == {0, 1}
    assert {(row.row, row.id, row["count"], row.place) for row in assigned} == {
        ("extra",) * 4
    }
    assert assign_shards(documents(spark, []), 4).collect() == []


def test_written_shards_are_sorted_by_slot_and_map_to_source_rows(
    spark, tmp_path, many_tasks
):
    write_shards(
        assign_shards(documents(spark, [(i, "text") for i in range(90)]), 3),
        f"{tmp_path}/shards",
    )
    for shard_dir in tmp_path.glob("shards/shard=*"):
        slots = [
            pq.read_table(file)["slot"].to_pylist()
            for file in sorted(shard_dir.glob("part-*"))
        ]
        assert sum(slots, []) == list(range(30))
    source_row_number = ShardLayout(90, 3).row_number(F.col("shard"), F.col("slot"))
    assert (
        spark.read.parquet(f"{tmp_path}/shards")
        .filter(source_row_number == F.col("doc_id"))
        .count()
        == 90
    )
