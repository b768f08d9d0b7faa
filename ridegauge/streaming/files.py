"""Streaming jobs that ingest the matcher's files from the landing bucket.

On every trigger, tasks list the bucket, and new object keys are appended to a manifest table. Spark's file source
streams that table, and each micro-batch reads the files that it lists. Files are tracked by key, so one that
arrives with an old modification time is still read, and no single process holds all keys.
"""

import math
from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from ridegauge.functions.clock import PERIOD_SECONDS, period_start
from ridegauge.functions.grids import MAP_ZOOM, square_cell
from ridegauge.jobs.ingest import lines_to_messages
from ridegauge.operators.attempts import side_points
from ridegauge.operators.lines import (
    decode_lines,
    explode_file_lines,
    invalid_lines,
    filter_valid_lines,
)
from ridegauge.sources.landing import LISTING_SCHEMA, Bucket, list_files, read_files
from ridegauge.sources.scratch import materialize_with_count, scratch_scope
from ridegauge.sources.stored import new_load_id
from ridegauge.sources.topic import Topic
from ridegauge.streaming.entity_rates import EntityRates
from ridegauge.streaming.job import StreamJob, cached

FILES_PER_FETCH = 10_000


class _FileManifest(StreamJob):
    """Record each landed file once. The input stream only triggers polling, and each manifest file is one fetch."""

    def __init__(
        self, spark: SparkSession, bucket: Bucket, location: str, files_per_fetch: int
    ):
        if files_per_fetch < 1:
            raise ValueError(f"files_per_fetch must be positive, got {files_per_fetch}")
        super().__init__(
            spark.readStream.format("rate-micro-batch").load(rowsPerBatch=1), location
        )
        self._bucket = bucket
        self.files = self.table(
            "files",
            LISTING_SCHEMA,
            max_loads=math.inf,
            options={"maxRecordsPerFile": files_per_fetch},
        )

    def apply(self, batch: DataFrame | None, load_id: str) -> None:
        new_files = list_files(self.spark, self._bucket).join(
            self.files.read(), "object_key", "left_anti"
        )
        new_files, count = materialize_with_count(new_files)
        if count:
            self.files.append(new_files.orderBy("object_key"), load_id)

    def result(self) -> DataFrame:
        return self.files.read()

    def _process_available(self) -> None:
        with scratch_scope():
            self.apply(None, new_load_id())


class _FileJob(StreamJob):
    """Pass the lines of each landed file to `take` once, at most `files_per_fetch` files at a time."""

    def __init__(
        self, spark: SparkSession, bucket: Bucket, location: str, files_per_fetch: int
    ):
        manifest = _FileManifest(spark, bucket, f"{location}/ledger", files_per_fetch)
        super().__init__(
            manifest.files.stream(maxFilesPerTrigger=1), location, feeder=manifest
        )
        self._bucket = bucket

    def apply(self, batch: DataFrame, load_id: str) -> None:
        self.take(
            explode_file_lines(read_files(batch, self._bucket)).select(
                "object_key", "line_text"
            ),
            load_id,
        )

    @abstractmethod
    def take(self, lines: DataFrame, load_id: str) -> None:
        """Process the lines of one fetch."""


class FilePublisher(_FileJob):
    """Publish the lines of each newly landed file, skipping files already published. Messages carry the `run_id`."""

    def __init__(
        self,
        spark: SparkSession,
        bucket: Bucket,
        topic: Topic,
        location: str,
        files_per_fetch: int = FILES_PER_FETCH,
        run_id: str | None = None,
    ):
        super().__init__(spark, bucket, location, files_per_fetch)
        self._topic = topic
        self._run_id = run_id or new_load_id()

    def take(self, lines: DataFrame, load_id: str) -> None:
        self._topic.publish(lines_to_messages(lines, self._run_id), load_id)

    def result(self) -> DataFrame:
        return self._topic.read()


class SquareRates(_FileJob):
    """Maintain request and driver match rates per square cell and period, directly from the landed files."""

    def __init__(
        self,
        spark: SparkSession,
        bucket: Bucket,
        location: str,
        period: int = PERIOD_SECONDS,
        zoom: int = MAP_ZOOM,
        files_per_fetch: int = FILES_PER_FETCH,
    ):
        super().__init__(spark, bucket, location, files_per_fetch)
        self._period, self._zoom = period, zoom
        key_schema = "side string, cell_x bigint, cell_y bigint, period_start bigint"
        self._rates = EntityRates(self, key_schema, "period_start")
        self.quarantine = self.table(
            "quarantine", "object_key string, line_text string, reason string"
        )

    def take(self, lines: DataFrame, load_id: str) -> None:
        with cached(decode_lines(lines)) as decoded:
            self.quarantine.append(invalid_lines(decoded), load_id)
            points = side_points(filter_valid_lines(decoded))
            self._rates.add(
                points.select(
                    "*", *square_cell(self._zoom), period_start(self._period)
                ),
                load_id,
            )

    def result(self) -> DataFrame:
        return self._rates.read()
