"""Schema-agnostic row helpers that work regardless of the caller's column names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Join sides that grow with the corpus are broadcast up to this many bytes, and shuffled otherwise.
BROADCAST_MAX_BYTES = 32 << 20


def pack_row() -> Column:
    """Pack all columns into the struct `row` to avoid name collisions with an operator's internal columns."""
    return F.struct("*").alias("row")


def unpack_row(packed: DataFrame, *output_columns: str) -> DataFrame:
    """Select the fields of the struct `row`, followed by `output_columns`, which replace fields of the same name."""
    fields = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in output_columns
    ]
    return packed.select(
        *[F.col("row")[name].alias(name) for name in fields], *output_columns
    )


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Evaluate a struct once and add the given fields as columns."""
    packed = df.select(pack_row(), struct.alias("result"))
    return unpack_row(packed.select("row", "result.*"), *field_names)


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is deterministic across runs and retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(
    df: DataFrame, num_rows: int, sample_size: int, seed: int
) -> DataFrame:
    """Sample about `sample_size` of `num_rows` rows, never more, selected and ordered by a seeded content hash."""
    sample_key = uniform(F.lit(seed), F.struct("*"))
    sampled = df.select(pack_row(), sample_key.alias("ticket")).filter(
        F.col("ticket") * num_rows < sample_size
    )
    return unpack_row(sampled.orderBy("ticket").limit(sample_size))
