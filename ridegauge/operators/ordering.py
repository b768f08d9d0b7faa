"""Window calculations for skewed keys that are too large for one task.

A standard window sends all rows of a key to one task, and one zone or one shared login can account for a
third of a table. These helpers produce the same results while distributing each key across many tasks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ridegauge.operators.joins import join_aggregate
from ridegauge.sources.scratch import materialize

BLOCK_ROWS = 4096


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column | None = None,
    name: str = "position",
    total: str | None = None,
) -> DataFrame:
    """Add a zero-based row number within each key, or the sum of `weight` over the preceding rows.

    `weight` must be an integer or boolean. If `total` is set, a column of that name holds the key's total count or sum.

    Ties are broken arbitrarily, and keys must not be null. Rows are range-partitioned evenly, regardless of
    skew. Each partition computes its own running sum, which is then offset by the totals of the preceding
    partitions. The partitions are materialized first, since recomputing them would change their boundaries.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    partitioned = materialize(sorted_df.withColumns(id_columns))

    if weight is None:
        increment = F.lit(1)
        running_total = F.col("_row")
        start_value = F.min("_row")
    else:
        increment = weight.cast("long")
        partition_window = Window.partitionBy(*keys, "_slice").orderBy("_row")
        running_total = (
            F.sum(increment).over(
                partition_window.rowsBetween(Window.unboundedPreceding, 0)
            )
            - increment
        )
        start_value = F.lit(0)

    key_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.sum(increment).alias("n"), start_value.alias("first"))
        .withColumn(
            "_shift",
            F.sum("n").over(key_window.orderBy("_slice")) - F.col("n") - F.col("first"),
        )
        .withColumns({total: F.sum("n").over(key_window)} if total else {})
        .drop("n", "first")
    )
    numbered = join_aggregate(partitioned, offsets, [*keys, "_slice"]).withColumn(
        name, running_total + F.col("_shift")
    )
    return numbered.drop("_slice", "_row", "_shift")


def block_index(position: Column, block_rows: int = BLOCK_ROWS) -> Column:
    """Return the index of the block containing `position`, for blocks of `block_rows` consecutive rows."""
    return F.floor(position / block_rows)


def with_bounded_window_columns(
    numbered: DataFrame,
    keys: Sequence[str],
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    before: int,
    after: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add window columns that read at most `before` preceding and `after` following rows, ordered by `position`.

    The window is partitioned by block, and each block is padded with copies of the adjacent rows. `is_copy`
    flags those rows while the expressions from `build_columns` are evaluated.
    """
    position = F.col("position")
    block_ids = F.sequence(
        block_index(position - after, block_rows),
        block_index(position + before, block_rows),
    )
    padded = numbered.withColumn("block", F.explode(block_ids))
    padded = padded.withColumn(
        "is_copy", F.col("block") != block_index(position, block_rows)
    )
    window = Window.partitionBy(*keys, "block").orderBy(position)
    return (
        padded.withColumns(dict(build_columns(window)))
        .filter(~F.col("is_copy"))
        .drop("is_copy")
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], bucket: Column
) -> DataFrame:
    """Return `keys`, `order_by` and a `previous` struct of the prior row's `order_by` values (null for a key's first row).

    `bucket` splits a key into ranges that fit in a task, such as hours, and must be non-decreasing in
    `order_by`. The last row of each bucket is carried over to the next non-empty bucket. Keys must not be null.
    """
    bucket_keys = [*keys, "_stretch"]
    # The join below infers these filters for one branch. Applying them explicitly lets both branches share one shuffle.
    not_null_filter = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    bucketed = df.withColumns(
        {"_stretch": bucket, "_place": F.struct(*order_by)}
    ).filter(not_null_filter)
    bucketed = bucketed.select(*bucket_keys, "_place").repartition(*bucket_keys)
    next_bucket = F.lead("_stretch").over(Window.partitionBy(*keys).orderBy("_stretch"))
    boundary_rows = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.max("_place").alias("_last"))
        .withColumn("_stretch", next_bucket)
    )
    previous_in_bucket = F.lag("_place").over(
        Window.partitionBy(*bucket_keys).orderBy("_place")
    )
    joined = bucketed.withColumn("_before", previous_in_bucket).join(
        boundary_rows.hint("merge"), bucket_keys, "left"
    )
    return joined.select(
        *keys, "_place.*", F.coalesce("_before", "_last").alias("previous")
    )
