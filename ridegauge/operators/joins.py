"""Helpers that control the physical join strategy for large or skewed inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.sources.scratch import materialize

BROADCAST_LIMIT = 256 << 20


def with_join_hint(
    df: DataFrame, max_size_bytes: float, broadcast_limit: int = BROADCAST_LIMIT
) -> DataFrame:
    """Hint a broadcast join if `max_size_bytes` is within `broadcast_limit`, otherwise a sort-merge join.

    The merge hint is needed because Spark estimates the size of exploded rows from their source file and
    would broadcast them regardless of row count. In a sort-merge join, adaptive query execution (AQE)
    splits skewed partitions.
    """
    return F.broadcast(df) if max_size_bytes <= broadcast_limit else df.hint("merge")


def join_aggregate(
    df: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on its grouping keys, tolerating key skew.

    Spark would otherwise reuse the aggregate's partitioning for the join, which stops AQE from splitting
    skewed partitions. Materializing the aggregate prevents that. It also gives Spark its actual size, so a
    small aggregate is broadcast and `df` is not shuffled at all.
    """
    return df.join(materialize(aggregated), list(keys), how)
