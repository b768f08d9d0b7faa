"""List and read the matcher's output files from a landing folder or bucket.

Spark's built-in file sources are unsuitable: they skip empty files and names that start with `_` or
`.`, and the text source also splits lines on a bare CR. Instead, tasks list and read the files through
`pyarrow.fs`, so the executors need access to the folder. The tasks return raw text, and Spark
handles the parsing.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.sources.folders import Folder
from ridegauge.sources.scratch import materialize_with_metrics
from ridegauge.tasks import register_module_by_value

register_module_by_value(__name__)

# Object key prefix and suffix that identify the matcher's output files.
PREFIX = "data"
SUFFIX = ".csv"

CHUNK_BYTES = 16 << 20
LISTING_SCHEMA = "object_key string, size bigint"

# Maps `pyarrow.fs` argument names to Hadoop S3A config keys.
_S3_SETTINGS = {
    "region": "endpoint.region",
    "endpoint_override": "endpoint",
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
}
_CHUNK_SCHEMA = "object_key string, start bigint, content binary"
_BATCH_BYTES = 4 << 20
_MIN_TASK_BYTES = 4 << 20
_MAX_TASK_BYTES = 256 << 20
_OPEN_COST_BYTES = 16 << 10

# (object key, start offset, end offset). A chunk contains the lines that start within this byte range.
_Chunk = tuple[str, int, int]


@dataclass(frozen=True)
class Bucket:
    """A folder whose files are addressed by object key (their relative path). Create one with `open_bucket`."""

    location: str
    prefix: str
    s3_settings: Mapping[str, str | bool] = field(repr=False)

    @cached_property
    def opened(self) -> tuple[fs.FileSystem, str]:
        """The `pyarrow.fs` file system and the bucket's root path within it."""
        scheme, _, path = self.location.partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), re.sub(r"^/+", "/", path)
        if scheme in ("s3", "s3a", "s3n"):
            return fs.S3FileSystem(**self.s3_settings), path.strip("/")
        filesystem, path = fs.FileSystem.from_uri(self.location)
        return filesystem, path.rstrip("/")

    def entries(
        self, folder_key: str, recursive: bool
    ) -> tuple[list[tuple[str, int]], list[str]]:
        """Return (key, size) for each matching file under `folder_key`, and the subfolders still to be listed."""
        (filesystem, root), files, folders = self.opened, [], []
        for entry in filesystem.get_file_info(
            fs.FileSelector(f"{root}/{folder_key}".rstrip("/"), recursive=recursive)
        ):
            key = entry.path[len(root) + 1 :]
            if entry.type != fs.FileType.Directory:
                if key.startswith(self.prefix) and key.endswith(SUFFIX):
                    files.append((key, entry.size))
            elif not recursive and (
                key.startswith(self.prefix) or self.prefix.startswith(f"{key}/")
            ):
                folders.append(key)
        return files, folders

    def read(self, chunks: Iterable[_Chunk]) -> Iterator[pa.RecordBatch]:
        """Read chunks and yield their bytes in record batches of a few megabytes."""
        (filesystem, root), rows, buffered_bytes = self.opened, [], 0
        for key, start, end in chunks:
            with filesystem.open_input_file(f"{root}/{key}") as file:
                read_start, read_end = _find_line_start(file, start), _find_line_start(
                    file, end
                )
                rows.append(
                    {
                        "object_key": key,
                        "start": start,
                        "content": file.read_at(read_end - read_start, read_start),
                    }
                )
            buffered_bytes += read_end - read_start
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def open_bucket(
    spark: SparkSession,
    folder: str,
    prefix: str = PREFIX,
    region: str | None = None,
    anonymous: bool = False,
) -> Bucket:
    """Open `folder` as a `Bucket`. As in Spark, a path without a scheme resolves to the default file system.

    S3 access uses the session's `fs.s3a.*` settings unless overridden by `region` or `anonymous`.
    """
    location = Folder(spark, folder).location
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    bucket_name = location.partition("://")[2].partition("/")[0]

    def get_s3a_setting(key: str) -> str:
        return (
            hadoop_conf.get(f"fs.s3a.bucket.{bucket_name}.{key}")
            or hadoop_conf.get(f"fs.s3a.{key}")
            or ""
        )

    settings = {
        argument: get_s3a_setting(key) for argument, key in _S3_SETTINGS.items()
    }
    if anonymous or "AnonymousAWSCredentialsProvider" in get_s3a_setting(
        "aws.credentials.provider"
    ):
        settings = {
            argument: settings[argument] for argument in ("region", "endpoint_override")
        } | {"anonymous": True}
    settings["region"] = region or settings["region"]
    return Bucket(
        location,
        prefix,
        {argument: value for argument, value in settings.items() if value},
    )


def list_files(spark: SparkSession, bucket: Bucket) -> DataFrame:
    """Recursively list the `object_key` and `size` of the matcher's files. A missing folder fails the job.

    Subfolders at the first two branching levels are distributed across tasks, which then list them recursively.
    """

    def expand_folders(
        batches: Iterable[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(batch.drop_null().columns, batch.column_names)
            for key in batch["object_key"].filter(batch["size"].is_null()).to_pylist():
                pending_folders = deque([key])
                while len(pending_folders) == 1:
                    files, folders = bucket.entries(
                        pending_folders.popleft(), recursive
                    )
                    pending_folders.extend(folders)
                    yield _build_listing_batch(files)
                yield _build_listing_batch(
                    [(folder, None) for folder in pending_folders]
                )

    # A null size marks a folder that has not been listed yet.
    entries = spark.range(0, 1, numPartitions=1).selectExpr(
        "'' AS object_key", "bigint(NULL) AS size"
    )
    for _ in range(2):
        entries = entries.mapInArrow(
            partial(expand_folders, recursive=False), LISTING_SCHEMA
        )
        entries = entries.repartition(
            spark.sparkContext.defaultParallelism, "object_key"
        )
    return entries.mapInArrow(partial(expand_folders, recursive=True), LISTING_SCHEMA)


def read_files(
    files: DataFrame, bucket: Bucket, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the listed files into rows of `object_key`, `start` and `file_text`.

    Large files are split across tasks, with one row per chunk of whole lines. `start` gives the chunk order.
    """

    def read_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return bucket.read(
            chunk for batch in batches for chunk in zip(*batch.to_pydict().values())
        )

    last_byte = F.greatest("size", F.lit(1)) - 1
    chunk_starts = files.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_byte, F.lit(chunk_bytes)))
    )
    chunks = chunk_starts.select(
        "object_key",
        "start",
        F.least("size", F.col("start") + chunk_bytes).alias("end"),
    )
    chunks, metrics = materialize_with_metrics(
        chunks, n_chunks="count(*)", n_bytes="coalesce(sum(end - start), 0)"
    )
    n_tasks = _task_count(
        metrics.n_chunks,
        metrics.n_bytes,
        files.sparkSession.sparkContext.defaultParallelism,
    )
    contents = chunks.repartition(n_tasks, "object_key", "start").mapInArrow(
        read_chunks, _CHUNK_SCHEMA
    )
    return contents.select(
        "object_key", "start", F.col("content").cast("string").alias("file_text")
    )


def _task_count(n_chunks: int, n_bytes: int, n_cores: int) -> int:
    """Return a task count that bounds the bytes per task and uses every core if there is enough data."""
    cost_bytes = n_bytes + _OPEN_COST_BYTES * n_chunks
    return max(
        1, cost_bytes // _MAX_TASK_BYTES, min(n_cores, cost_bytes // _MIN_TASK_BYTES)
    )


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the position of the first line starting at or after `offset`, or the file size if there is none."""
    if offset == 0:
        return 0
    block_size = 1 << 16
    for position in range(offset - 1, file.size(), block_size):
        newline_index = file.read_at(
            min(block_size, file.size() - position), position
        ).find(b"\n")
        if newline_index >= 0:
            return position + newline_index + 1
    return file.size()


def _build_listing_batch(entries: list[tuple[str, int | None]]) -> pa.RecordBatch:
    keys = [key for key, _ in entries]
    sizes = [size for _, size in entries]
    return pa.record_batch(
        {"object_key": pa.array(keys, pa.string()), "size": pa.array(sizes, pa.int64())}
    )
