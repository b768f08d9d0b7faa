"""Data quality checks for missing, duplicate, malformed and late records upstream of the match rates."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.functions.clock import (
    PERIOD_SECONDS,
    floor_to_interval,
    period_start,
    received_later_than,
    utc_day,
)
from ridegauge.operators.attempts import RUN_KEYS, SIDES
from ridegauge.operators.joins import join_aggregate, with_join_hint
from ridegauge.operators.lines import (
    decode_lines,
    explode_file_lines,
    filter_valid_lines,
)
from ridegauge.operators.ordering import with_previous_row
from ridegauge.operators.ranges import repartition_by_range, range_partition_count
from ridegauge.sources.inputs import ATTEMPT_FIELDS, COORDINATES
from ridegauge.sources.scratch import materialize_with_metrics

ALLOWANCES = (0, 60, 300, 600, 1800, 7200)
# A run with more attempts than this is treated as skewed and audited across multiple tasks.
CROWDED_RUN = 1 << 16

_ATTEMPTS_PER_TASK = 1 << 18
_RUN_KEY_BYTES = 64
_OFFSETS_PER_STRETCH = 1 << 14
_FAULTS = {
    "n_null": " OR ".join(f"{name} IS NULL" for name in ATTEMPT_FIELDS),
    "n_non_finite": " OR ".join(
        f"abs({name}) >= double('inf')" for name in COORDINATES
    ),
    "n_empty_id": "'' IN (matching_id, request_id, driver_id)",
    "n_zero_point": " OR ".join(
        f"{side}_longitude = 0 AND {side}_latitude = 0" for side in SIDES
    ),
}


def quality_profile(raw_attempts: DataFrame) -> DataFrame:
    """Count the rows failing each quality check, and the duplicates of earlier rows, per arrival day.

    A day's duplicate count is its row count minus the distinct rows first seen that day, which avoids sorting
    duplicates. Nearly all rows are unique, so deduplication runs in range partitions of bounded size. Triggers a
    count of `raw_attempts` to size those partitions.
    """
    day = utc_day(F.unix_seconds("received_at")).alias("received_day")
    issue_counts = raw_attempts.groupBy(day).agg(
        F.count("*").alias("n_rows"),
        *[F.expr(f"count_if({check}) AS {name}") for name, check in _FAULTS.items()],
    )
    partitioned = repartition_by_range(
        raw_attempts, ["computed_at", *ATTEMPT_FIELDS], raw_attempts.count()
    )
    deduplicated = partitioned.groupBy(*ATTEMPT_FIELDS).agg(
        F.min("received_at").alias("received_at")
    )
    n_duplicates = F.col("n_rows") - F.coalesce("count", F.lit(0))
    daily_counts = issue_counts.join(
        deduplicated.groupBy(day).count(), "received_day", "left"
    )
    return daily_counts.select(*issue_counts.columns, n_duplicates.alias("n_repeats"))


def run_audit(attempts: DataFrame) -> DataFrame:
    """Check that each run tried every request-driver pair exactly once and matched no request or driver twice.

    All checks are local to a run, so a single shuffle by run is enough. Eagerly evaluates `attempts` to size the tasks
    and detect skewed runs. Those would cause stragglers, so they are shuffled by pair and by entity instead.
    """
    # Hash collisions only affect which path a run takes; the counts are grouped by the actual run keys.
    keyed = attempts.withColumn("run_key", F.xxhash64(*RUN_KEYS))
    run_sizes, metrics = materialize_with_metrics(
        keyed.groupBy("run_key").agg(F.count("*").alias("n")),
        n_ordinary_rows=f"coalesce(sum(if(n > {CROWDED_RUN}, 0, n)), 0)",
        n_crowded_runs=f"count_if(n > {CROWDED_RUN})",
    )
    if metrics.n_crowded_runs:
        skewed_keys = with_join_hint(
            run_sizes.filter(F.col("n") > CROWDED_RUN),
            metrics.n_crowded_runs * _RUN_KEY_BYTES,
        )
        non_skewed, skewed = (
            keyed.join(skewed_keys, "run_key", how) for how in ("anti", "semi")
        )
        runs = _count_runs_single_shuffle(
            non_skewed, metrics.n_ordinary_rows
        ).unionByName(_count_skewed_runs(skewed))
    else:
        runs = _count_runs_single_shuffle(attempts, metrics.n_ordinary_rows)
    return runs.selectExpr(
        *runs.columns[:-2],
        "n_requests * n_drivers - n_pairs AS n_missing",
        "double_requests",
        "double_drivers",
        "n_rows = n_pairs AND n_missing + double_requests + double_drivers = 0 AS is_clean",
    )


def lateness_costs(
    attempts: DataFrame,
    thresholds: Sequence[int] = ALLOWANCES,
    period: int = PERIOD_SECONDS,
) -> DataFrame:
    """Measure the effect of each allowed-lateness threshold, in seconds, on city-wide period rates.

    All thresholds are aggregated as columns in a single pass, then unpivoted into rows.
    """

    def is_on_time(seconds: int) -> Column:
        return ~received_later_than(
            floor_to_interval("computed_at", period), period + seconds
        )

    period_counts = attempts.groupBy(period_start(period)).agg(
        F.count("*").alias("total"),
        F.count_if("is_match").alias("matched"),
        *[
            F.count_if(is_on_time(seconds)).alias(f"total_{seconds}")
            for seconds in thresholds
        ],
        *[
            F.count_if(is_on_time(seconds) & F.col("is_match")).alias(
                f"matched_{seconds}"
            )
            for seconds in thresholds
        ],
    )
    costs = [
        F.expr(
            f"""struct({s} AS allowed_seconds,
                       coalesce(sum(total - total_{s}), 0) AS n_late,
                       try_divide(sum(total - total_{s}), sum(total)) AS late_share,
                       count_if(total_{s} < total) AS n_periods_hit,
                       max(abs(matched / total - try_divide(matched_{s}, total_{s}))) AS max_rate_error)"""
        )
        for s in thresholds
    ]
    return period_counts.agg(F.array(*costs).alias("costs")).select(F.inline("costs"))


def offset_audit(records: DataFrame) -> DataFrame:
    """Report the record count, redeliveries, offset gaps and resume offset for each topic partition."""
    partition_keys = ["topic_name", "partition_id"]
    offsets = records.select(*partition_keys, "record_offset").distinct()
    with_previous = with_previous_row(
        offsets,
        partition_keys,
        ["record_offset"],
        floor_to_interval("record_offset", _OFFSETS_PER_STRETCH),
    )
    gap_size = F.coalesce(
        F.col("record_offset") - F.col("previous.record_offset") - 1, F.lit(0)
    )
    summary = with_previous.groupBy(*partition_keys).agg(
        F.count("*").alias("n_records"),
        F.min("record_offset").alias("first_offset"),
        (F.max("record_offset") + 1).alias("resume_offset"),
        F.count_if(gap_size > 0).alias("n_gaps"),
        F.sum(gap_size).alias("n_missing"),
        F.max(gap_size).alias("longest_gap"),
    )
    return summary.join(
        records.groupBy(*partition_keys).count(), partition_keys
    ).select(
        *partition_keys,
        "n_records",
        (F.col("count") - F.col("n_records")).alias("n_redelivered"),
        "first_offset",
        "resume_offset",
        "n_gaps",
        "n_missing",
        "longest_gap",
    )


def reconcile(files: DataFrame, records: DataFrame) -> DataFrame:
    """Count each file's distinct valid lines that are missing from, or duplicated in, a topic's records."""
    status = F.expr(
        "CASE n_missing WHEN 0 THEN 'sent' WHEN n_lines THEN 'unsent' ELSE 'incomplete' END"
    )
    return (
        _count_records_per_line(files, records)
        .groupBy("object_key")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("n_records") == 0).alias("n_missing"),
            F.count_if(F.col("n_records") > 1).alias("n_multiple"),
        )
        .withColumn("status", status)
    )


def find_missing_attempts(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return the lines from `find_missing_lines` that are valid attempts."""
    return filter_valid_lines(find_missing_lines(files, records)).select(
        "line_text", "object_key", "n_missing"
    )


def find_missing_lines(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return the decoded lines that occur more often in the files than in the distinct records.

    Duplicate lines count towards rates, so `n_missing` is the number of copies to backfill. A line's
    `object_key` is the first file that contains it.
    """
    file_counts = (
        explode_file_lines(files.select("object_key", "file_text"))
        .groupBy("line_text", "object_key")
        .count()
    )
    sent_deltas = records.selectExpr(
        "payload AS line_text", "NULL AS object_key", "-1L AS count"
    )
    net_counts = (
        file_counts.unionByName(sent_deltas)
        .groupBy("line_text")
        .agg(F.min("object_key").alias("object_key"), F.sum("count").alias("n_missing"))
    )
    return decode_lines(net_counts.filter("n_missing > 0"))


def _count_runs_single_shuffle(attempts: DataFrame, n_rows: int) -> DataFrame:
    """Compute the audit counts for each run in a single shuffle.

    Each pair is counted once, preferring a matched attempt. A request or driver counts as double-matched on its
    second matched pair.
    """
    n_partitions = max(
        range_partition_count(n_rows), math.ceil(n_rows / _ATTEMPTS_PER_TASK)
    )
    run_keys = ["computed_at", "matching_id"]
    # The first two windows share one sort.
    pair_window = Window.partitionBy(*run_keys, "request_id", "driver_id").orderBy(
        F.desc("is_match")
    )
    request_window = (
        Window.partitionBy(*run_keys, "request_id")
        .orderBy("driver_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    driver_window = Window.partitionBy(*run_keys, "driver_id").orderBy(
        F.desc("is_matched_pair")
    )
    numbered = (
        attempts.repartition(n_partitions, *run_keys)
        .withColumn("is_pair", F.row_number().over(pair_window) == 1)
        .withColumn("is_matched_pair", F.col("is_pair") & F.col("is_match"))
        .withColumn("request_row", F.row_number().over(request_window))
        .withColumn(
            "request_matches", F.count_if("is_matched_pair").over(request_window)
        )
        .withColumn("driver_row", F.row_number().over(driver_window))
    )
    return numbered.groupBy(*RUN_KEYS).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(request_row = 1) AS n_requests"),
        F.expr("count_if(driver_row = 1) AS n_drivers"),
        F.expr("count_if(is_pair) AS n_pairs"),
        F.expr("count_if(is_matched_pair AND request_matches = 2) AS double_requests"),
        F.expr("count_if(is_matched_pair AND driver_row = 2) AS double_drivers"),
    )


def _count_skewed_runs(attempts: DataFrame) -> DataFrame:
    """Compute the audit counts for skewed runs.

    Partial aggregation before each of the three shuffles keeps any task from receiving a whole run, entity or pair.
    """
    entity_counts = (
        attempts.groupBy(*RUN_KEYS, "request_id", "driver_id")
        .agg(F.count("*").alias("n"), F.max("is_match").alias("is_match"))
        .selectExpr("*", "explode(array(true, false)) AS is_request")
        .groupBy(
            *RUN_KEYS, "is_request", F.expr("if(is_request, request_id, driver_id)")
        )
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("partners"),
            (F.count_if("is_match") > 1).alias("is_double"),
        )
    )
    return entity_counts.groupBy(*RUN_KEYS).agg(
        F.expr("sum(n) FILTER (WHERE is_request) AS n_rows"),
        F.expr("count_if(is_request) AS n_requests"),
        F.expr("count_if(NOT is_request) AS n_drivers"),
        F.expr("sum(partners) FILTER (WHERE is_request) AS n_pairs"),
        F.expr("count_if(is_request AND is_double) AS double_requests"),
        F.expr("count_if(NOT is_request AND is_double) AS double_drivers"),
    )


def _count_records_per_line(files: DataFrame, records: DataFrame) -> DataFrame:
    lines = (
        explode_file_lines(files.select("object_key", "file_text"))
        .select("object_key", "line_text")
        .distinct()
    )
    record_counts = records.groupBy(F.col("payload").alias("line_text")).agg(
        F.count("*").alias("n_records")
    )
    return join_aggregate(
        filter_valid_lines(decode_lines(lines)), record_counts, ["line_text"], "left"
    ).fillna({"n_records": 0})
