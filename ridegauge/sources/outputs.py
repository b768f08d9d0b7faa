"""Write-once job outputs."""

from pyspark.sql import DataFrame


def write_new(
    rows: DataFrame, location: str, file_format: str = "parquet"
) -> DataFrame:
    """Write `rows` to `location`, which must not already exist, and return a DataFrame backed by the written files."""
    rows.write.format(file_format).save(location)
    return rows.sparkSession.read.format(file_format).schema(rows.schema).load(location)
