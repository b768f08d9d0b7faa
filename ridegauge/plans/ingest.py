"""Queries that ingest and validate raw input: matcher files, topic messages and zone files."""

from pyspark.sql import DataFrame, SparkSession

from ridegauge.jobs import ingest
from ridegauge.operators import audits, lines
from ridegauge.plans.inputs import Inputs
from ridegauge.sources.scratch import create_scratch_folder


def scan_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line of the matcher files with its source file and line number."""
    return lines.explode_file_lines(_files(spark, data_dir).drop("modified_at"))


def scan_first_files(
    spark: SparkSession, data_dir: str, file_limit: int = 50
) -> DataFrame:
    """Return the lines of the first `file_limit` files by name, for a trial load.

    A negative limit reads all files, and 0 reads none.
    """
    limited_files = lines.limit_files(_files(spark, data_dir), file_limit)
    return lines.explode_file_lines(
        limited_files.select("object_key", "file_no", "file_text")
    )


def strict_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fully valid files, quarantine any file with an invalid line, and return a per-file report."""
    return ingest.load_files_strict(
        _files(spark, data_dir), create_scratch_folder(spark, "strict")
    )


def decode_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid topic messages into a typed table of attempts."""
    return lines.filter_valid_lines(
        lines.decode_lines(_records(spark, data_dir), "payload")
    ).drop("payload")


def decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine topic messages that are not valid attempts, each with its rejection reason."""
    return ingest.quarantine_records(
        _records(spark, data_dir),
        f"{create_scratch_folder(spark, 'rejects')}/quarantine",
    )


def load_zone_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pipe-delimited zone file into a polygon table and return a per-line report."""
    return ingest.load_zone_lines(
        Inputs(spark, data_dir).table("zone_file"),
        create_scratch_folder(spark, "zones"),
    )


def reconcile_files_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's attempts against the topic to identify files that need resending."""
    return audits.reconcile(_files(spark, data_dir), _records(spark, data_dir))


def unsent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attempts in the matcher files that are missing from the topic, with the number of copies to resend."""
    return audits.find_missing_attempts(
        _files(spark, data_dir), _records(spark, data_dir)
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and redelivered record counts and the consumer resume offset per topic partition."""
    return audits.offset_audit(Inputs(spark, data_dir).table("topic_records"))


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.filter_matcher_files(Inputs(spark, data_dir).table("landing_files"))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.deduplicate_records(Inputs(spark, data_dir).table("topic_records"))
