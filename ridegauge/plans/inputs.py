"""Input tables and shared views for the named queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ridegauge.operators.attempts import SIDES, side_points, filter_valid_attempts
from ridegauge.operators.spatial import ShapeIndex
from ridegauge.operators.zones import parse_draft_zones, index_zones
from ridegauge.sources.inputs import (
    BATCH_BYTES,
    read_table,
    stream_table,
    table_location,
)


@dataclass(frozen=True)
class Inputs:
    """Reader for the tables in a data directory and the views shared across queries."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, name, table_location(self.data_dir, name))

    def stream(self, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(
            self.spark, name, table_location(self.data_dir, name), batch_bytes
        )

    def attempts(self) -> DataFrame:
        """Return the valid attempts: those with no null, NaN or infinite fields."""
        return filter_valid_attempts(self.table("attempts"))

    def points(self, *sides: str) -> DataFrame:
        """Return the points of valid attempts for the given sides (both by default)."""
        return side_points(self.attempts(), sides or SIDES)

    def located(self, *sides: str) -> DataFrame:
        """Spatially join attempt points to zones, returning one row per point and covering zone."""
        return self.zones().locate(self.points(*sides))

    def zones(self) -> ShapeIndex:
        """Build a spatial index of the active zones."""
        return index_zones(self.table("zones"))

    def draft(self) -> ShapeIndex:
        """Build a spatial index of the zones in the draft zone file."""
        return index_zones(parse_draft_zones(self.table("zone_file")))
