"""Replay messages missing from the topic and update the stored rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.jobs.ingest import resend_missing
from ridegauge.operators.attempts import side_points
from ridegauge.operators.rates import TICK_KEYS
from ridegauge.operators.spatial import ShapeIndex
from ridegauge.sources.landing import Bucket
from ridegauge.sources.rate_store import RateStore
from ridegauge.sources.stored import StoredTable
from ridegauge.sources.topic import Topic
from ridegauge.streaming.topic_rates import RunningRates

_REJECTED_LINE_SCHEMA = (
    "object_key string, line_text string, n_missing bigint, reason string"
)


def repair(
    spark: SparkSession,
    bucket: Bucket,
    topic: Topic,
    zones: ShapeIndex,
    location: str,
    store: RateStore | None = None,
) -> DataFrame:
    """Resend missing messages and catch up the streaming aggregation at `location`, which must be stopped.

    Returns all stored rates, with `n_restored` counting each rate's attempts resent across all repair runs.
    Missing lines that are not valid attempts are written to the table `<location>/unsent_invalid`. Each step is
    idempotent, so an interrupted or repeated repair never sends duplicates or double-counts a line.
    """
    resent_df = resend_missing(
        spark,
        bucket,
        topic,
        StoredTable(spark, f"{location}/unsent_invalid", _REJECTED_LINE_SCHEMA),
    )
    rates_df = RunningRates(topic, zones, location, store=store).catch_up()
    restored_counts_df = (
        zones.locate(side_points(resent_df))
        .groupBy(*TICK_KEYS)
        .agg(F.sum("n_resent").alias("n_restored"))
    )
    return rates_df.join(restored_counts_df, list(TICK_KEYS), "left").select(
        *TICK_KEYS,
        "matched",
        "total",
        F.zeroifnull("n_restored").alias("n_restored"),
        "rate",
    )
