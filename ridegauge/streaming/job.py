"""Base class and shared helpers for streaming jobs."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridegauge.functions.clock import floor_to_interval
from ridegauge.sources.folders import Folder
from ridegauge.sources.scratch import create_scratch_folder, scratch_scope
from ridegauge.sources.stored import StoredTable

# Store keyed state on disk instead of on the heap, unless the session is configured otherwise.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# The years 2000 to 2100. Other timestamps are invalid and share one slot, which bounds the number of partitions.
_VALID_EPOCH_RANGE = (946_684_800, 4_102_444_799)


class StreamJob(ABC):
    """A streaming job that appends each micro-batch to stored tables exactly once.

    The checkpoint and the tables are both stored under `location`, so a job created with the same location
    resumes where the last one stopped. When Spark replays an interrupted batch, the load id is unchanged,
    and tables that have already committed that load skip it.

    A job that streams from an upstream job's table passes that job as its `feeder`, and runs it too.
    """

    output_mode = "append"
    has_state = False
    state_settings: Mapping[str, str] = {}

    def __init__(
        self, stream: DataFrame, location: str, feeder: "StreamJob | None" = None
    ):
        self.spark = stream.sparkSession
        self.location = Folder(self.spark, location).location
        self._stream, self._feeder = stream, feeder
        self._checkpoint = Folder(self.spark, f"{self.location}/checkpoint")

    @abstractmethod
    def apply(self, batch: DataFrame, load_id: str) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, interval: int = 1) -> list[StreamingQuery]:
        """Start the job in the background, polling for new input every `interval` seconds."""
        if self._feeder:
            return [
                *self._feeder.start(interval),
                self._start(processingTime="1 second"),
            ]
        return [self._start(processingTime=f"{interval} seconds")]

    def catch_up(self) -> DataFrame:
        """Process only the currently available input, then stop and return the result."""
        self._process_available()
        return self.result()

    def close(self) -> DataFrame:
        """Signal the end of input so that any pending output is flushed, and return the result."""
        return self.result()

    def table(self, name: str, schema: str, **table_kwargs) -> StoredTable:
        """Return a table stored under the job's location."""
        return StoredTable(
            self.spark, f"{self.location}/{name}", schema, **table_kwargs
        )

    def timed_table(
        self, name: str, schema: str, time_col: str, bucket_seconds: int, **table_kwargs
    ) -> StoredTable:
        """Return a job table partitioned by `slot`, a time bucket of `bucket_seconds` on `time_col`.

        A batch reads at most the partitions that it touches, so the job can accept arbitrarily late data,
        and old partitions are scanned only when such data arrives.
        """
        partition_by = {"slot": floor_to_time_bucket(time_col, bucket_seconds)}
        return self.table(
            name,
            f"{schema}, slot bigint",
            partition_by=partition_by,
            sort_by=[time_col],
            **table_kwargs,
        )

    def _process_available(self) -> None:
        if self._feeder:
            self._feeder._process_available()
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _start(self, **trigger) -> StreamingQuery:
        writer = self._stream.writeStream.outputMode(self.output_mode).trigger(
            **trigger
        )
        with _use_rocksdb_state_store(self.spark, self.state_settings):
            return writer.foreachBatch(self._run_batch).start(
                checkpointLocation=self._checkpoint.location
            )

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Batch ids start at 0 in every checkpoint, so the load id includes the checkpoint's query id.
        load_id = (
            f"{json.loads(self._checkpoint.read_text('metadata'))['id']}.{batch_id}"
        )
        with scratch_scope():
            if self.has_state:
                # Spark commits state when a batch is evaluated, so evaluate it exactly once, even on a replay.
                # Read it back in the job's own session, where adaptive query execution is not disabled.
                changes_path = f"{create_scratch_folder(self.spark)}/changes"
                batch.write.parquet(changes_path)
                batch = self.spark.read.schema(batch.schema).parquet(changes_path)
            self.apply(batch, load_id)


def floor_to_time_bucket(time_col: str, bucket_seconds: int) -> Column:
    """Return the start of the time bucket containing `time_col`, or null for an out-of-range timestamp."""
    return F.when(
        F.col(time_col).between(*_VALID_EPOCH_RANGE),
        floor_to_interval(time_col, bucket_seconds),
    )


def partition_filter_since(
    start_time: float, bucket_seconds: int
) -> Callable[[dict[str, str | None]], bool]:
    """Return a predicate matching the `slot` partitions that may contain rows at or after `start_time`."""
    return (
        lambda partition: partition["slot"] is None
        or int(partition["slot"]) + bucket_seconds > start_time
    )


def upsert(table: StoredTable, df: DataFrame, load_id: str) -> None:
    """Upsert `df` by appending it with a higher `version`. The table must use `make_latest_version_combiner`."""
    table.append(
        df.withColumn("version", F.lit(len(table.load_ids())).cast("long")), load_id
    )


def make_latest_version_combiner(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that merges loads by keeping the row with the highest `version` per key."""

    def combine(df: DataFrame) -> DataFrame:
        value_struct = F.struct(*[name for name in df.columns if name not in keys])
        return (
            df.groupBy(*keys)
            .agg(F.max_by(value_struct, "version").alias("latest"))
            .select(*keys, "latest.*")
        )

    return combine


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch while it is written to several tables. Spark recomputes partitions lost with an executor."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


@contextmanager
def _use_rocksdb_state_store(
    spark: SparkSession, job_settings: Mapping[str, str]
) -> Iterator[None]:
    settings = {**_ROCKSDB_STATE_CONFIG, **job_settings}
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
