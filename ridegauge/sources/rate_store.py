"""Storage for rates per side, zone and tick, and for the zone polygons used to compute them."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.functions import geometry
from ridegauge.functions.clock import utc_day
from ridegauge.operators.rates import TICK_KEYS, make_rate_merger
from ridegauge.operators.spatial import ShapeIndex
from ridegauge.sources.stored import StoredTable

RATE_SCHEMA = "matched bigint, total bigint, rate double"
TICK_RATE_SCHEMA = f"side string, zone_name string, computed_at bigint, {RATE_SCHEMA}"

_SHAPE_SCHEMA = "zoning int, zone_name string, wkt string, xmin double, xmax double, ymin double, ymax double"


class RateStore:
    """Stores one rate per side, zone, tick and `zoning`, partitioned by `side` and UTC `rate_day`.

    A zoning is a version of the zones, numbered from 1. Its polygons are stored in the `shapes` table, so a rate
    keeps its original geometry when zone boundaries change. Any Spark file format is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        format_kwargs = {"file_format": file_format, "options": options or {}}
        self.table = StoredTable(
            spark,
            location,
            f"{TICK_RATE_SCHEMA}, zoning int, rate_day date",
            partition_by={"side": F.col("side"), "rate_day": utc_day("computed_at")},
            combine=make_rate_merger(*TICK_KEYS, "zoning", "rate_day"),
            sort_by=["zone_name"],
            **format_kwargs,
        )
        self.shapes = StoredTable(
            spark, f"{location}/shapes", _SHAPE_SCHEMA, **format_kwargs
        )

    def register(self, zones: ShapeIndex, label: str = "zones") -> int:
        """Return the zoning version, storing its polygons if it is new. A different `label` creates a new version."""
        load_id = f"{label}.{zones.fingerprint}"
        if not self.shapes.has_load(load_id):
            zones_with_bbox = zones.polygons.select(
                "zone_name", "wkt", F.inline(F.array(geometry.bounding_box("rings")))
            )
            self.shapes.append(
                zones_with_bbox.withColumn(
                    "zoning", F.lit(len(self.shapes.load_ids()) + 1)
                ),
                load_id,
            )
        return self.shapes.load_ids().index(load_id) + 1

    def read(self, days: range | None = None) -> DataFrame:
        """Read the current rates. If `days` (epoch days) is given, other days are pruned before file listing."""
        return self.table.read(
            lambda partition: days is None
            or (day := _parse_partition_day(partition)) is None
            or day in days
        )

    def days(self, side: str) -> list[int]:
        """Return the epoch days that have rates for `side`, in ascending order."""
        return sorted(
            _parse_partition_day(part)
            for part in self.table.partitions()
            if part["side"] == side and part["rate_day"]
        )

    def add(self, rates: DataFrame, zoning: int, load_id: str) -> None:
        """Append `rates`, adding their counts to those already stored."""
        self.table.append(rates.withColumn("zoning", F.lit(zoning)), load_id)

    def replace_days(
        self,
        rates: DataFrame,
        zoning: int,
        start_day: int | None,
        end_day: int | None,
        load_id: str,
    ) -> None:
        """Overwrite the partitions from `start_day` to `end_day` inclusive with `rates`. None means unbounded."""

        def in_range(partition: dict[str, str | None]) -> bool:
            if (day := _parse_partition_day(partition)) is None:
                return end_day is None
            return (start_day is None or day >= start_day) and (
                end_day is None or day <= end_day
            )

        self.table.replace(rates.withColumn("zoning", F.lit(zoning)), load_id, in_range)


def _parse_partition_day(partition: dict[str, str | None]) -> int | None:
    """Return the partition's epoch day, or None for timestamps beyond the supported date range.

    Uses NumPy because Python dates do not support years after 9999.
    """
    return partition["rate_day"] and int(
        np.datetime64(partition["rate_day"], "D").astype(int)
    )
