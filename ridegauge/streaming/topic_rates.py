"""Streaming jobs that aggregate the attempts topic into rates per side, zone and tick. Late records are never dropped."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    floor_to_interval,
)
from ridegauge.jobs.ingest import BadLineError
from ridegauge.operators.attempts import side_points
from ridegauge.operators.joins import with_join_hint
from ridegauge.operators.lines import decode_lines, invalid_lines, filter_valid_lines
from ridegauge.operators.rates import (
    TICK_KEYS,
    make_rate_merger,
    compute_attempt_rates,
    merge_rates,
    compute_tick_rates,
)
from ridegauge.operators.spatial import ShapeIndex
from ridegauge.sources.rate_store import TICK_RATE_SCHEMA, RateStore
from ridegauge.sources.scratch import materialize_with_count
from ridegauge.sources.topic import RECORD_ID, Topic
from ridegauge.streaming.job import StreamJob, cached, floor_to_time_bucket

BATCH_SECONDS = 60

_RECORD_SCHEMA = "partition_id bigint, record_offset bigint, appended bigint"
_RECORD_ID_BYTES = 64


class _TopicRates(StreamJob):
    """Base job that deduplicates redelivered records and assigns their attempts to zones.

    Invalid payloads are quarantined. With `fail_on_bad_line`, they instead fail the job before the batch is aggregated.
    """

    def __init__(
        self, topic: Topic, zones: ShapeIndex, location: str, fail_on_bad_line: bool
    ):
        records_df = topic.stream().select(
            *RECORD_ID, F.unix_seconds("appended_at").alias("appended"), "payload"
        )
        super().__init__(records_df, location)
        self._zones = zones
        self._fail_on_bad_line = fail_on_bad_line
        schema = f"{_RECORD_SCHEMA}, deliveries bigint, is_known boolean"
        self._consumed = (
            self.timed_table("consumed", schema, "appended", SECONDS_PER_HOUR)
            if topic.redelivers
            else None
        )
        self.quarantine = self.table(
            "quarantine", f"{_RECORD_SCHEMA}, payload string, reason string"
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        if self._consumed:
            # Spark does no column pruning on a micro-batch, so without caching every ID scan would refetch all payloads.
            with cached(batch_df) as records_df:
                self._count(self._first_deliveries(records_df, load_id), load_id)
        else:
            self._count(batch_df, load_id)

    def _count(self, records_df: DataFrame, load_id: str) -> None:
        """Decode once, validate and aggregate. Payloads are kept only for quarantine; `matching_id` is not needed."""
        invalid_payload = F.when(F.col("reason").isNotNull(), F.col("payload"))
        with cached(
            decode_lines(records_df, "payload")
            .withColumn("payload", invalid_payload)
            .drop("matching_id")
        ) as decoded_df:
            if self._fail_on_bad_line and (
                invalid_row := invalid_lines(decoded_df).first()
            ):
                raise BadLineError(
                    f"partition {invalid_row.partition_id}, offset {invalid_row.record_offset}: {invalid_row.reason}"
                )
            self.quarantine.append(invalid_lines(decoded_df), load_id)
            self._store(
                self._zones.locate(side_points(filter_valid_lines(decoded_df))), load_id
            )

    def _first_deliveries(self, batch_df: DataFrame, load_id: str) -> DataFrame:
        """Deduplicate records within and across batches by record ID, without storing payloads.

        As long as redeliveries are rare, only the payloads of duplicated records are shuffled.
        """
        key_cols = [*RECORD_ID, "appended"]
        if not self._consumed.has_load(load_id):
            seen_df = self._consumed.read_near(batch_df, "appended").select(
                *key_cols, F.lit(True).alias("is_known")
            )
            grouped = (
                batch_df.select(*key_cols, F.lit(False).alias("is_known"))
                .union(seen_df)
                .groupBy(*key_cols)
            )
            counts_df = grouped.agg(
                F.count_if(~F.col("is_known")).alias("deliveries"),
                F.max("is_known").alias("is_known"),
            )
            self._consumed.append(counts_df.filter("deliveries > 0"), load_id)
        redelivered_df, n_redelivered = materialize_with_count(
            self._consumed.read_load(load_id).filter("is_known OR deliveries > 1")
        )
        size_bound = n_redelivered * _RECORD_ID_BYTES
        unique_df = batch_df.join(
            with_join_hint(redelivered_df, size_bound), list(RECORD_ID), "left_anti"
        )
        duplicates_df = batch_df.join(
            with_join_hint(redelivered_df.filter("NOT is_known"), size_bound),
            list(RECORD_ID),
            "left_semi",
        )
        return unique_df.union(duplicates_df.distinct()) if size_bound else batch_df

    @abstractmethod
    def _store(self, located_df: DataFrame, load_id: str) -> None:
        """Aggregate one batch of zone-assigned points and write the rates."""


class BatchRates(_TopicRates):
    """Append rates per batch, where a batch is a `batch_seconds` tumbling window of broker append time.

    A tick whose records span several batches has a row in each. Using broker time makes the
    output identical whether the topic is consumed live or replayed later.
    """

    def __init__(
        self,
        topic: Topic,
        zones: ShapeIndex,
        location: str,
        fail_on_bad_line: bool = False,
        batch_seconds: int = BATCH_SECONDS,
    ):
        super().__init__(topic, zones, location, fail_on_bad_line)
        self._batch_seconds = batch_seconds
        # A batch can span two micro-batches, so its partial aggregates are merged.
        self.rates = self.table(
            "rates",
            f"batch_start bigint, {TICK_RATE_SCHEMA}, slot bigint",
            partition_by={
                "side": F.col("side"),
                "slot": floor_to_time_bucket("computed_at", SECONDS_PER_DAY),
            },
            combine=make_rate_merger("batch_start", *TICK_KEYS, "slot"),
        )

    def _store(self, located_df: DataFrame, load_id: str) -> None:
        batch_start = floor_to_interval("appended", self._batch_seconds).alias(
            "batch_start"
        )
        self.rates.append(
            compute_attempt_rates(located_df, batch_start, *TICK_KEYS), load_id
        )

    def result(self) -> DataFrame:
        return self.rates.read().drop("slot")


class RunningRates(_TopicRates):
    """Incrementally maintain one rate per side, zone and tick in a rate store (default: `<location>/rates`).

    If the job restarts with different zones or a different `zones_label`, it writes rates under a new zoning.
    Earlier zonings keep their geometries.
    """

    def __init__(
        self,
        topic: Topic,
        zones: ShapeIndex,
        location: str,
        fail_on_bad_line: bool = False,
        store: RateStore | None = None,
        zones_label: str = "zones",
    ):
        super().__init__(topic, zones, location, fail_on_bad_line)
        self.store = store or RateStore(self.spark, f"{self.location}/rates")
        self.zoning = self.store.register(zones, zones_label)

    def _store(self, located_df: DataFrame, load_id: str) -> None:
        self.store.add(compute_tick_rates(located_df), self.zoning, load_id)

    def result(self) -> DataFrame:
        """Return the rates merged by zone name across all zonings."""
        return merge_rates(self.store.read(), *TICK_KEYS)
