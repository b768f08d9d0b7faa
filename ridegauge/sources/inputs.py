"""Schemas and readers for the input tables, each stored as `<name>.parquet` in a data folder."""

import re

from pyspark.sql import DataFrame, SparkSession

from ridegauge.functions.geometry import RINGS_TYPE
from ridegauge.sources.stored import StoredTable

BATCH_BYTES = 64 << 30

# The nine fields of an attempt, in the order they appear in each line of matcher output.
ATTEMPT_FIELDS = {
    "matching_id": "string",
    "request_id": "string",
    "request_latitude": "double",
    "request_longitude": "double",
    "driver_id": "string",
    "driver_latitude": "double",
    "driver_longitude": "double",
    "is_match": "boolean",
    "computed_at": "bigint",
}
ATTEMPT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in ATTEMPT_FIELDS.items()
)
COORDINATES = tuple(
    name for name, data_type in ATTEMPT_FIELDS.items() if data_type == "double"
)
GEOJSON_TYPE = f"struct<type: string, coordinates: {RINGS_TYPE}>"

SCHEMAS = {
    "attempts": f"{ATTEMPT_SCHEMA}, received_at timestamp",
    "landing_files": "object_key string, modified_at timestamp, file_text string",
    "topic_records": (
        "topic_name string, partition_id bigint, record_offset bigint, appended_at timestamp, payload string"
    ),
    "zones": "zone_name string, wkt string",
    "zone_file": "line_no bigint, line_text string",
    "rate_history": (
        f"doc_id bigint, side string, zone_name string, computed_at bigint, rate double, polygon {GEOJSON_TYPE}"
    ),
    "probes": (
        "probe_id bigint, side string, probe_point struct<longitude: double, latitude: double>, "
        "as_of bigint, p bigint, alpha double"
    ),
    "lookup_calls": "call_id bigint, called_at timestamp, route string, body_json string",
}


def table_location(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under `data_dir`."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, table_name: str, location: str) -> DataFrame:
    """Read a Parquet file, Parquet folder or `StoredTable` using the schema for `table_name`."""
    table = StoredTable(spark, location, SCHEMAS[table_name])
    return (
        table.read()
        if table.load_ids()
        else spark.read.schema(SCHEMAS[table_name]).parquet(location)
    )


def stream_table(
    spark: SparkSession, table_name: str, location: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a Parquet file or folder, including subfolders, using the schema for `table_name`.

    Any backlog is processed in micro-batches of about `batch_bytes`.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )
    # The streaming file source only accepts a single file as a glob pattern, so wrap the file name in braces.
    return reader.parquet(re.sub(r"([^/]+\.parquet)$", r"{\1}", location))
