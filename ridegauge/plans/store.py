"""Maintenance of stored rates. These queries write to a scratch folder and report on the output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.functions.clock import received_later_than
from ridegauge.jobs import store as jobs
from ridegauge.operators.history import build_shape_versions
from ridegauge.plans.inputs import Inputs
from ridegauge.sources.documents import DocumentStore
from ridegauge.sources.outputs import write_new
from ridegauge.sources.rate_store import RateStore
from ridegauge.sources.scratch import create_scratch_folder

PUNCTUAL_SECONDS = 60
ARCHIVE_CUTOFF = 1745024400


def backfill_rate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the rate store from archived attempts, reprocess the latest day, and summarise by side and day."""
    inputs = Inputs(spark, data_dir)
    store = RateStore(spark, create_scratch_folder(spark, "rates"))
    zones = inputs.zones()
    jobs.backfill(inputs.attempts(), zones, store)
    latest_day = (
        store.read()
        .filter(F.year("rate_day").between(1, 9999))
        .agg(F.max("rate_day"))
        .first()[0]
    )
    if latest_day:
        jobs.backfill(inputs.attempts(), zones, store, latest_day, latest_day)
    return (
        store.read()
        .groupBy("side", "rate_day")
        .agg(
            F.count("*").alias("n_rates"),
            F.count_distinct("zone_name").alias("n_zones"),
            F.sum("matched").alias("matched"),
            F.sum("total").alias("total"),
            F.avg("rate").alias("mean_rate"),
        )
    )


def merge_late_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill rates from on-time attempts, merge in those arriving over a minute late, and report the changes."""
    inputs = Inputs(spark, data_dir)
    store = RateStore(spark, create_scratch_folder(spark, "rates"))
    zones = inputs.zones()
    is_late = received_later_than(F.col("computed_at"), PUNCTUAL_SECONDS)
    jobs.backfill(inputs.attempts().filter(~is_late), zones, store)
    return jobs.merge_attempts(
        inputs.attempts().filter(is_late), zones, store, load_id="late"
    )


def export_rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every zone and tick rate as a JSON document with its polygon, and read the documents back."""
    inputs = Inputs(spark, data_dir)
    store = RateStore(spark, create_scratch_folder(spark, "rates"))
    target = DocumentStore(spark, create_scratch_folder(spark, "documents"))
    jobs.backfill(inputs.attempts(), inputs.zones(), store)
    jobs.export_documents(store, target)
    return _with_flat_polygon(target.read()).drop("doc_id")


def migrate_rate_store(
    spark: SparkSession, data_dir: str, formats: Sequence[str] = ("json", "orc")
) -> DataFrame:
    """Migrate the rate history through `formats`, validate each copy against its source, and return the final copy."""
    documents = Inputs(spark, data_dir).table("rate_history")
    for file_format in formats:
        documents = jobs.migrate(
            documents,
            DocumentStore(
                spark, create_scratch_folder(spark, file_format), file_format
            ),
        )
    return _with_flat_polygon(documents)


def archive_old_rates(
    spark: SparkSession, data_dir: str, cutoff: int = ARCHIVE_CUTOFF, depth: int = 10
) -> DataFrame:
    """Archive old documents and return each document's storage tier.

    Documents needed by lookups of up to `depth` rates at or after `cutoff` stay in the live tier.
    """
    live_dir = create_scratch_folder(spark, "live")
    archive_dir = create_scratch_folder(spark, "archive")
    documents = Inputs(spark, data_dir).table("rate_history")
    return jobs.archive_history(documents, live_dir, archive_dir, cutoff, depth).drop(
        "polygon"
    )


def compact_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the rate history, removing duplicates created by replays."""
    documents = Inputs(spark, data_dir).table("rate_history")
    return jobs.compact_history(
        documents, create_scratch_folder(spark, "history")
    ).drop("polygon")


def zone_shape_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the polygons embedded in stored rates into a table of shape versions per zone (SCD Type 2)."""
    versions = build_shape_versions(Inputs(spark, data_dir).table("rate_history"))
    return write_new(
        versions, f"{create_scratch_folder(spark, 'shapes')}/versions"
    ).drop("rings")


def _with_flat_polygon(documents: DataFrame) -> DataFrame:
    return documents.selectExpr(
        "* EXCEPT (polygon)", "polygon.type AS polygon_type", "polygon.coordinates"
    )
