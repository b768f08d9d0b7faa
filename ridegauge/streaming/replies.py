"""Streaming job that responds to lookup calls while the topic is being aggregated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.functions import smoothing
from ridegauge.functions.clock import SECONDS_PER_DAY
from ridegauge.operators.calls import decode_calls
from ridegauge.operators.lookups import compute_point_in_time_scores
from ridegauge.operators.spatial import ShapeIndex
from ridegauge.sources.scratch import materialize, materialize_with_count
from ridegauge.sources.topic import Topic
from ridegauge.streaming.job import (
    StreamJob,
    make_latest_version_combiner,
    partition_filter_since,
    upsert,
)
from ridegauge.streaming.topic_rates import BATCH_SECONDS, BatchRates

_CALL_SCHEMA = "call_id bigint, called bigint"
_LOOKUP_PARAMS_SCHEMA = "side string, longitude double, latitude double, as_of bigint, p bigint, alpha double"


class LookupReplies(StreamJob):
    """Maintain a response for each call, using the rates of the batches that had ended by the call time.

    Batch rates and their quarantine table are stored under `<location>/batches`. A call is scored on arrival and
    rescored if a batch that ended before it arrives late, so the result is independent of arrival order.
    """

    def __init__(
        self,
        calls: DataFrame,
        topic: Topic,
        zones: ShapeIndex,
        location: str,
        batch_seconds: int = BATCH_SECONDS,
    ):
        self._batches = BatchRates(
            topic, zones, f"{location}/batches", batch_seconds=batch_seconds
        )
        rate_updates = self._batches.rates.stream().select("batch_start")
        super().__init__(
            calls.unionByName(rate_updates, allowMissingColumns=True),
            location,
            feeder=self._batches,
        )
        self._zones = zones
        self._batch_seconds = batch_seconds
        self._calls = self.timed_table(
            "calls",
            f"{_CALL_SCHEMA}, {_LOOKUP_PARAMS_SCHEMA}",
            "called",
            SECONDS_PER_DAY,
        )
        self.refused = self.table(
            "refused", f"{_CALL_SCHEMA}, route string, body_json string, problem string"
        )
        schema = f"{_CALL_SCHEMA}, n_rates bigint, result double, version bigint"
        self._replies = self.timed_table(
            "replies",
            schema,
            "called",
            SECONDS_PER_DAY,
            combine=make_latest_version_combiner("call_id", "slot"),
        )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        new_calls = batch.filter("call_id IS NOT NULL").withColumn(
            "called", F.unix_seconds("called_at")
        )
        decoded = materialize(
            decode_calls(new_calls, keep=["called", "route", "body_json"])
        )
        self.refused.append(decoded.filter("problem IS NOT NULL"), load_id)
        self._calls.append(decoded.filter("problem IS NULL"), load_id)

        pending_calls = self._calls.read_load(load_id)
        changed_at = batch.agg(F.min("batch_start") + self._batch_seconds).first()[0]
        if changed_at is not None:
            is_affected = F.col("called") >= changed_at
            pending_calls = pending_calls.filter(~is_affected).union(
                self._calls.read(
                    partition_filter_since(changed_at, SECONDS_PER_DAY)
                ).filter(is_affected)
            )
        probes, count = materialize_with_count(
            pending_calls.withColumnsRenamed(
                {"call_id": "probe_id", "called": "asked_at"}
            )
        )
        if count:
            responses = self._answer(probes).withColumnsRenamed(
                {"probe_id": "call_id", "asked_at": "called"}
            )
            upsert(self._replies, responses, load_id)

    def result(self) -> DataFrame:
        return self._replies.read().select("call_id", "n_rates", "result")

    def _answer(self, probes: DataFrame) -> DataFrame:
        """Score probes with a one-day lookback, falling back to the full history for those with too few rates."""

        def compute_scores(probes_to_score: DataFrame, rates: DataFrame) -> DataFrame:
            stored_at = F.col("batch_start") + self._batch_seconds
            return compute_point_in_time_scores(
                probes_to_score, rates.withColumn("stored_at", stored_at), self._zones
            )

        table = self._batches.rates
        since = probes.agg(F.min("asked_at")).first()[0] - SECONDS_PER_DAY
        if all(map(partition_filter_since(since, SECONDS_PER_DAY), table.partitions())):
            return compute_scores(probes, table.read())
        recent_scores = compute_scores(
            probes,
            table.read(partition_filter_since(since, SECONDS_PER_DAY)).filter(
                F.col("computed_at") >= since
            ),
        )
        has_too_few_rates = F.col("n_rates") < smoothing.depth(F.col("p"))
        fallback_probes = probes.join(
            recent_scores.select("probe_id", "n_rates"), "probe_id"
        ).filter(has_too_few_rates)
        fallback_probes, count = materialize_with_count(
            self._zones.locate(fallback_probes).select(*probes.columns).distinct()
        )
        return (
            recent_scores.join(fallback_probes, "probe_id", "left_anti").union(
                compute_scores(fallback_probes, table.read())
            )
            if count
            else recent_scores
        )
