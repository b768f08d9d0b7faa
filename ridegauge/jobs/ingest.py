"""Batch ingestion of matcher output files and zone files."""

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ridegauge.functions import geometry
from ridegauge.operators.audits import find_missing_lines
from ridegauge.operators.joins import join_aggregate
from ridegauge.operators.lines import (
    decode_lines,
    explode_file_lines,
    invalid_lines,
    filter_valid_lines,
)
from ridegauge.operators.ordering import number_rows
from ridegauge.operators.zones import validate_zone_lines
from ridegauge.sources.inputs import ATTEMPT_FIELDS
from ridegauge.sources.landing import Bucket, list_files, read_files
from ridegauge.sources.outputs import write_new
from ridegauge.sources.scratch import materialize
from ridegauge.sources.stored import StoredTable, new_load_id
from ridegauge.sources.topic import RECORD_ID, Topic

# `run_id` prefix that identifies resent messages.
RESEND_PREFIX = "resend."

_COPIES_PER_ROW = 4096


class BadLineError(ValueError):
    """Raised when a job in strict mode encounters a line that is not a valid attempt."""


def publish_files(
    spark: SparkSession,
    bucket: Bucket,
    topic: Topic,
    file_limit: int = -1,
    run_id: str | None = None,
) -> None:
    """Publish each line of the matcher's files, valid or not, as a separate message.

    `file_limit` caps the number of files, ordered by key; a negative value means no limit. Any list, read or
    write error fails the job. Writes to a `FolderTopic` are atomic and idempotent per `run_id`.
    """
    run_id = run_id or new_load_id()
    files_df = list_files(spark, bucket)
    if file_limit >= 0:
        files_df = files_df.orderBy("object_key").limit(file_limit)
    topic.publish(
        lines_to_messages(explode_file_lines(read_files(files_df, bucket)), run_id),
        run_id,
    )


def resend_missing(
    spark: SparkSession,
    bucket: Bucket,
    topic: Topic,
    quarantine_table: StoredTable | None = None,
) -> DataFrame:
    """Reconcile the topic against the source files and republish each missing occurrence of an attempt.

    The resulting rates match those of a lossless publish. The topic must still retain every record published
    from these files. Missing lines that are invalid are not sent; they overwrite `quarantine_table`, if given.

    Returns the attempts resent by this and previous runs. Each row represents `n_resent` messages.
    """
    run_id = RESEND_PREFIX + new_load_id()
    observation = Observation()
    was_resent = F.col("run_id").startswith(RESEND_PREFIX) & (F.col("run_id") != run_id)
    existing_df = topic.read()
    # Spark prunes empty inputs from the plan, in which case no observed metrics are available.
    was_empty = existing_df.isEmpty()
    records_df = existing_df.observe(
        observation, F.count_if(was_resent).alias("n_resent")
    ).select(*RECORD_ID, "payload")
    files_df = read_files(list_files(spark, bucket), bucket)
    missing_df = materialize(
        find_missing_lines(
            files_df, records_df.distinct() if topic.redelivers else records_df
        )
    )
    if quarantine_table:
        quarantine_table.replace(invalid_lines(missing_df), run_id)
    # Spread the expansion of lines with many missing copies across tasks to avoid skew.
    batches_df = filter_valid_lines(missing_df).selectExpr(
        "*", f"explode(sequence(n_missing, 1, -{_COPIES_PER_ROW})) AS to_go"
    )
    batches_df = batches_df.repartition(
        spark.sparkContext.defaultParallelism, "line_text", "to_go"
    )
    exploded_df = batches_df.selectExpr(
        "*", f"explode(sequence(1, least(to_go, {_COPIES_PER_ROW})))"
    )
    topic.publish(lines_to_messages(exploded_df, run_id), run_id)

    resent_df = filter_valid_lines(missing_df).selectExpr(
        *ATTEMPT_FIELDS, "n_missing AS n_resent"
    )
    if was_empty or observation.get["n_resent"] == 0:
        return resent_df
    previously_resent_df = filter_valid_lines(
        decode_lines(existing_df.filter(was_resent), "payload")
    )
    return resent_df.union(
        previously_resent_df.selectExpr(*ATTEMPT_FIELDS, "1L AS n_resent")
    )


def lines_to_messages(lines_df: DataFrame, run_id: str) -> DataFrame:
    """Convert each line to a message, using the unmodified text as the payload."""
    return lines_df.select(
        F.col("line_text").alias("payload"), "object_key", F.lit(run_id).alias("run_id")
    )


def quarantine_records(records_df: DataFrame, location: str) -> DataFrame:
    """Write records whose `payload` is not a valid attempt, each with its `reason`, and return the stored rows."""
    return write_new(invalid_lines(decode_lines(records_df, "payload")), location)


def load_files_strict(
    files_df: DataFrame, location: str, fail_on_bad_line: bool = False
) -> DataFrame:
    """Load each file on an all-or-nothing basis and return a per-file report.

    Attempts from fully valid files are written to `attempts` under `location`. Other files are quarantined in
    full in `refused`. With `fail_on_bad_line`, an invalid line raises `BadLineError` before any output is written.
    A file may span multiple rows, each a chunk of complete lines, ordered by a `start` column.
    """
    is_chunked = "start" in files_df.columns
    files_df = files_df.select("object_key", *["start"] * is_chunked, "file_text")
    decoded_df = materialize(
        decode_lines(explode_file_lines(files_df, keep_empty_files=True)).drop(
            "line_text"
        )
    )
    if is_chunked:
        decoded_df = _number_lines_across_chunks(decoded_df)
    bad_line_no = F.when(F.col("reason").isNotNull(), F.col("line_no"))
    file_stats_df = materialize(
        decoded_df.groupBy("object_key").agg(
            F.count("line_no").alias("n_lines"),
            F.count(bad_line_no).alias("n_bad"),
            F.min(bad_line_no).alias("first_bad_line"),
        )
    )
    rejected_df = file_stats_df.filter("n_bad > 0")
    if fail_on_bad_line and (
        first_rejected := rejected_df.orderBy("object_key").first()
    ):
        raise BadLineError(
            f"{first_rejected.object_key}: line {first_rejected.first_bad_line} is not a valid attempt"
        )

    write_new(files_df.join(rejected_df, "object_key"), f"{location}/refused")
    accepted_df = decoded_df.filter(F.col("line_no").isNotNull()).join(
        rejected_df, "object_key", "left_anti"
    )
    loaded_df = write_new(
        accepted_df.select("object_key", "line_no", *ATTEMPT_FIELDS),
        f"{location}/attempts",
    )
    loaded_counts_df = loaded_df.groupBy("object_key").agg(
        F.count("*").alias("n_loaded")
    )
    return file_stats_df.join(loaded_counts_df, "object_key", "left").fillna(
        {"n_loaded": 0}
    )


def load_zone_lines(lines_df: DataFrame, location: str) -> DataFrame:
    """Validate and load the lines of a zone file, returning a per-line report.

    Valid lines and their parsed rings are written to `zones` under `location`, which any job can use as its
    zones table. Invalid lines are written to `refused` with the rejection reason in `status`.
    """
    validated_df = materialize(validate_zone_lines(lines_df))
    is_valid = F.col("status") == "ok"
    zones_df = write_new(
        validated_df.filter(is_valid).select("line_no", "zone_name", "wkt", "rings"),
        f"{location}/zones",
    )
    rejected_df = write_new(
        validated_df.filter(~is_valid).select("line_no", "line_text", "status"),
        f"{location}/refused",
    )
    name_counts_df = zones_df.groupBy("zone_name").agg(
        F.count("*").alias("n_same_name")
    )
    return (
        zones_df.join(name_counts_df, "zone_name")
        .withColumn("box", geometry.bounding_box("rings"))
        .select(
            "line_no",
            F.lit("ok").alias("status"),
            "zone_name",
            F.array_size("rings").alias("n_rings"),
            geometry.vertex_count("rings").alias("n_vertices"),
            "box.*",
            "n_same_name",
        )
        .unionByName(rejected_df.drop("line_text"), allowMissingColumns=True)
    )


def read_zone_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone file into a DataFrame with `line_no` and `line_text` columns."""
    order_cols = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )
    lines_df = materialize(
        spark.read.text(path, lineSep="\n").select("value", *order_cols)
    )
    return number_rows(lines_df, [], lines_df.columns[1:]).select(
        (F.col("position") + 1).alias("line_no"),
        F.regexp_replace("value", r"\r\z", "").alias("line_text"),
    )


def _number_lines_across_chunks(lines_df: DataFrame) -> DataFrame:
    chunks_df = lines_df.groupBy("object_key", "start").agg(
        F.count("line_no").alias("n")
    )
    line_offset = F.sum("n").over(
        Window.partitionBy("object_key").orderBy("start")
    ) - F.col("n")
    joined_df = join_aggregate(
        lines_df,
        chunks_df.select("object_key", "start", line_offset.alias("before")),
        ["object_key", "start"],
    )
    return joined_df.withColumn("line_no", F.col("line_no") + F.col("before"))
