"""Streaming jobs that run until all available data in the input tables is processed."""

from pyspark.sql import DataFrame, SparkSession

from ridegauge.plans.inputs import Inputs
from ridegauge.sources.inputs import table_location
from ridegauge.sources.scratch import create_scratch_folder
from ridegauge.sources.topic import FolderTopic
from ridegauge.streaming.entities import DriverPositions, DriverSessions, UnservedAlerts
from ridegauge.streaming.outcomes import LookupOutcomes
from ridegauge.streaming.replies import LookupReplies
from ridegauge.streaming.topic_rates import BatchRates
from ridegauge.streaming.zone_rates import SlidingRates


def aggregate_topic_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each 60-second batch of the topic into rates per side, zone and tick."""
    topic = FolderTopic(spark, table_location(data_dir, "topic_records"))
    return BatchRates(
        topic, Inputs(spark, data_dir).zones(), create_scratch_folder(spark, "batches")
    ).catch_up()


def stream_sliding_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request and driver rates per zone over a 15-minute window that slides every 5 minutes."""
    inputs = Inputs(spark, data_dir)
    return SlidingRates(
        inputs.stream("attempts"),
        inputs.zones(),
        create_scratch_folder(spark, "sliding"),
    ).catch_up()


def stream_unserved_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each request still unmatched after one minute, and close it if a match follows."""
    return UnservedAlerts(
        Inputs(spark, data_dir).stream("attempts"),
        create_scratch_folder(spark, "alerts"),
    ).catch_up()


def stream_driver_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each driver's availability, starting a new session after a gap of more than 5 minutes."""
    return DriverSessions(
        Inputs(spark, data_dir).stream("attempts"),
        create_scratch_folder(spark, "sessions"),
    ).catch_up()


def stream_driver_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest position, zone and match status for each driver."""
    inputs = Inputs(spark, data_dir)
    return DriverPositions(
        inputs.stream("attempts"),
        inputs.zones(),
        create_scratch_folder(spark, "positions"),
    ).catch_up()


def stream_lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed rate in each probe's grid cell over the 5 minutes after the probe."""
    inputs = Inputs(spark, data_dir)
    job = LookupOutcomes(
        inputs.stream("probes"),
        inputs.stream("attempts"),
        create_scratch_folder(spark, "outcomes"),
    )
    return job.catch_up()


def stream_lookup_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response to each lookup call from the topic batch rates stored as of the call time."""
    inputs = Inputs(spark, data_dir)
    topic = FolderTopic(spark, table_location(data_dir, "topic_records"))
    job = LookupReplies(
        inputs.stream("lookup_calls"),
        topic,
        inputs.zones(),
        create_scratch_folder(spark, "replies"),
    )
    return job.catch_up()
