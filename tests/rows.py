"""Helpers for building test input rows, tables and files."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# 2025-05-05 20:00:00 UTC, aligned to the start of both a night and a period.
T0 = 1746475200
DAY = 86400

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_INSTANT = pa.timestamp("us", "UTC")
_COLUMNS = {
    "attempts": {
        "matching_id": _TEXT,
        "request_id": _TEXT,
        "request_latitude": _DOUBLE,
        "request_longitude": _DOUBLE,
        "driver_id": _TEXT,
        "driver_latitude": _DOUBLE,
        "driver_longitude": _DOUBLE,
        "is_match": pa.bool_(),
        "computed_at": _LONG,
        "received_at": _INSTANT,
    },
    "landing_files": {"object_key": _TEXT, "modified_at": _INSTANT, "file_text": _TEXT},
    "topic_records": {
        "topic_name": _TEXT,
        "partition_id": _LONG,
        "record_offset": _LONG,
        "appended_at": _INSTANT,
        "payload": _TEXT,
    },
    "zones": {"zone_name": _TEXT, "wkt": _TEXT},
    "zone_file": {"line_no": _LONG, "line_text": _TEXT},
    "rate_history": {
        "doc_id": _LONG,
        "side": _TEXT,
        "zone_name": _TEXT,
        "computed_at": _LONG,
        "rate": _DOUBLE,
        "polygon": pa.struct(
            {"type": _TEXT, "coordinates": pa.list_(pa.list_(pa.list_(_DOUBLE)))}
        ),
    },
    "probes": {
        "probe_id": _LONG,
        "side": _TEXT,
        "probe_point": pa.struct({"longitude": _DOUBLE, "latitude": _DOUBLE}),
        "as_of": _LONG,
        "p": _LONG,
        "alpha": _DOUBLE,
    },
    "lookup_calls": {
        "call_id": _LONG,
        "called_at": _INSTANT,
        "route": _TEXT,
        "body_json": _TEXT,
    },
}


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table."""
    columns = _COLUMNS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
    )


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_df(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from space-separated column names, inferring types from the row values."""
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=columns.split())
    )


def write_files(output_dir: Path, contents_by_path: Mapping[str, str]) -> None:
    """Write each string verbatim to its relative path under `output_dir`."""
    for relative_path, content in contents_by_path.items():
        (output_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / relative_path).write_bytes(content.encode())


def append_input_rows(data_dir: Path, name: str, rows: Iterable[tuple]) -> None:
    """Append rows to an input table directory as a new Parquet part file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def epoch_to_datetime(seconds: float) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def make_attempt(
    request="r",
    driver="d",
    match=False,
    at=T0,
    pickup=(0.5, 0.5),
    car=None,
    run="m",
    delay=1.0,
) -> tuple:
    """Build a match attempt row. Points are (longitude, latitude); the driver location `car` defaults to `pickup`."""
    return (
        run,
        request,
        *pickup[::-1],
        driver,
        *(car or pickup)[::-1],
        match,
        at,
        epoch_to_datetime(at + delay),
    )


def to_csv_line(row: tuple) -> str:
    """Serialise an attempt row in the matcher's CSV format."""
    return ",".join(
        str(value).lower() if isinstance(value, bool) else str(value)
        for value in row[:9]
    )


def box(west: float, south: float, east: float, north: float) -> list[list[float]]:
    """Return a closed rectangular ring with the given bounds."""
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def wkt(*rings: list) -> str:
    """Format rings as a WKT polygon."""
    return f"POLYGON({','.join('(' + ','.join(f'{x} {y}' for x, y in ring) + ')' for ring in rings)})"


def to_geojson(*rings: list) -> dict:
    """Convert rings to a GeoJSON polygon, as stored in rate documents."""
    return {"type": "Polygon", "coordinates": list(rings)}


TWO_SQUARES = [("west", wkt(box(0, 0, 1, 1))), ("east", wkt(box(1, 0, 2, 1)))]
