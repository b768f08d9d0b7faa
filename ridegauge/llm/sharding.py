"""A reproducible shuffle into shards, where each row's shard and slot can be computed from its row number."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.llm.feistel import permute_index, unpermute_index, integer_divide
from ridegauge.llm.rows import BROADCAST_MAX_BYTES, unpack_row, pack_row
from ridegauge.operators.joins import with_join_hint
from ridegauge.operators.ordering import number_rows
from ridegauge.sources.scratch import materialize

_NUMBERED_ID_BYTES = 128


@dataclass(frozen=True)
class ShardLayout:
    """Assigns `rows` permuted row numbers to shards round-robin, so shard sizes differ by at most one."""

    rows: int
    shards: int
    seed: int = 0

    def place(self, row_number: Column) -> Column:
        """Return a row's position in the global shuffled order."""
        return permute_index(row_number, self.rows, F.lit(self.seed))

    def shard_and_slot(self, position: Column) -> dict[str, Column]:
        """Return the `shard` and `slot` columns for a shuffled position."""
        return {
            "shard": (position % self.shards).cast("int"),
            "slot": integer_divide(position, self.shards),
        }

    def row_number(self, shard: Column, slot: Column) -> Column:
        """Return the row number at a shard and slot, so that a reader can resume anywhere without an index."""
        return unpermute_index(slot * self.shards + shard, self.rows, F.lit(self.seed))


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """Add a 0-based `row_number` ordered by an integer id, and the `shard` and contiguous `slot` it permutes to.

    The result depends on the rows and the seed, not on input order or partitioning. Every row gets a unique slot:
    null ids sort first, and rows with duplicate ids are ordered by a hash of their content. Other columns of any
    type pass through unless an output column replaces them, and an empty input yields an empty result.
    Only ids are sorted; rows with a unique id are shuffled at most once.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = df.select(pack_row(), F.struct(id_column).alias("id"))
    ids = number_rows(
        keyed.groupBy("id").count(),
        [],
        ["id"],
        weight=F.col("count"),
        name="row_number",
    )
    num_distinct, num_rows = ids.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).first()

    numbered = keyed.join(
        with_join_hint(ids, num_distinct * _NUMBERED_ID_BYTES, BROADCAST_MAX_BYTES),
        "id",
    )
    if num_distinct < num_rows:
        numbered = numbered.filter("count = 1").unionByName(
            _break_id_ties(numbered.filter("count > 1"))
        )
    layout = ShardLayout(num_rows, num_shards, seed)
    permuted = numbered.withColumn("place", layout.place(F.col("row_number")))
    return unpack_row(
        permuted.withColumns(layout.shard_and_slot(F.col("place"))),
        "row_number",
        "shard",
        "slot",
    )


def write_shards(sharded: DataFrame, location: str) -> None:
    """Write a new directory per shard. Several tasks may write a shard; file name order follows slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(location)


def _break_id_ties(duplicates: DataFrame) -> DataFrame:
    # Identical rows are interchangeable, so an arbitrary tiebreaker can spread them across tasks. Materialize it
    # first, or a retried task could number them differently.
    duplicates = materialize(
        duplicates.withColumn("copy", F.monotonically_increasing_id())
    )
    ranked = number_rows(
        duplicates, ["row_number"], [F.xxhash64(F.col("row").cast("string")), "copy"]
    )
    return ranked.withColumn(
        "row_number", F.col("row_number") + F.col("position")
    ).drop("copy", "position")
