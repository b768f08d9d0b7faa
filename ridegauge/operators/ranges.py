"""Range partitioning for high-cardinality aggregations that barely reduce the row count."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Partitions below the minimum are not worth the task overhead; those above the maximum might not fit in memory.
MIN_RANGE_ROWS = 1 << 16
MAX_RANGE_ROWS = 1 << 20

# Spark's default partition limit for unbuffered (bypass merge) shuffle writes. Grow partitions before exceeding it.
_UNBUFFERED_RANGES = 200


def range_partition_count(n_rows: int) -> int:
    """Return the number of range partitions to use for `n_rows` rows."""
    return max(
        min(n_rows // MIN_RANGE_ROWS, _UNBUFFERED_RANGES),
        math.ceil(n_rows / MAX_RANGE_ROWS),
        1,
    )


def repartition_by_range(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Range-partition up to `n_rows` rows by `keys` into bounded partitions. Sampling evaluates `df` an extra time.

    An aggregation on these keys then needs no further shuffle and holds one partition at a time. By default, it
    would buffer a task's entire input and then scatter adjacent keys by hash. Range partitioning co-locates rows
    that share their leading keys, so repeated ids compress well in both the shuffle and downstream writes.
    Rows with identical keys always go to the same partition, however many there are.
    """
    return df.repartitionByRange(range_partition_count(n_rows), *dict.fromkeys(keys))
