"""Parse zone WKT into validated rings and build a spatial index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.functions import geometry
from ridegauge.functions.evaluation import once
from ridegauge.operators.joins import BROADCAST_LIMIT, join_aggregate
from ridegauge.operators.spatial import ShapeIndex, index_shapes

_MAX_TASKS = 64


def split_zone_lines(lines: DataFrame) -> DataFrame:
    """Split `line_text`, formatted as `polygon|name`, into `wkt` and `zone_name`. Empty names become null."""
    fields = F.split("line_text", r"\|")
    return lines.withColumns(
        {"wkt": F.get(fields, 0), "zone_name": F.nullif(F.get(fields, 1), F.lit(""))}
    )


def parse_draft_zones(lines: DataFrame) -> DataFrame:
    """Parse zone file lines into the zones table format, dropping lines without a name."""
    return split_zone_lines(lines).filter(F.col("zone_name").isNotNull())


def get_earliest_zones(history: DataFrame) -> DataFrame:
    """Return the earliest polygon of each zone in a rate history, in the zones table format."""
    first_ticks = history.groupBy("zone_name").agg(
        F.min("computed_at").alias("computed_at")
    )
    earliest_docs = join_aggregate(history, first_ticks, ["zone_name", "computed_at"])
    rings = earliest_docs.groupBy("zone_name").agg(
        F.min_by("polygon.coordinates", "doc_id").alias("rings")
    )
    return rings.select("zone_name", geometry.rings_to_wkt("rings").alias("wkt"))


def parse_zone_polygons(zones: DataFrame) -> DataFrame:
    """Parse `wkt` into a `rings` column and keep only valid polygons."""
    return _with_rings(zones).filter(geometry.is_valid_polygon("rings"))


def index_zones(zones: DataFrame, broadcast_limit: int = BROADCAST_LIMIT) -> ShapeIndex:
    """Build a spatial index from `zone_name` and `wkt`, merging rows by name and skipping invalid polygons."""
    # WKT is small but expensive to parse and decompose, so repartition regardless of input size.
    repartitioned = zones.repartition(
        min(zones.sparkSession.sparkContext.defaultParallelism, _MAX_TASKS), "zone_name"
    )
    return index_shapes(
        parse_zone_polygons(repartitioned), "zone_name", broadcast_limit
    )


def validate_zone_lines(lines: DataFrame) -> DataFrame:
    """Return every zone file line with its `zone_name`, `rings` and `status` (ok, no_name or bad_polygon)."""
    status = (
        F.when(F.col("zone_name").isNull(), "no_name")
        .when(geometry.is_valid_polygon("rings"), "ok")
        .otherwise("bad_polygon")
    )
    return _with_rings(split_zone_lines(lines)).withColumn("status", status)


def _with_rings(zones: DataFrame) -> DataFrame:
    return zones.withColumn("rings", once(geometry.parse_wkt_rings("wkt")))
