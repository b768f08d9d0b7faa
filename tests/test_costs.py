"""Read, shuffle, write and memory costs of jobs over full attempt rows, and checks that partitioning preserves results."""

import json
import math
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.jobs.repair import repair
from ridegauge.models import predictions
from ridegauge.operators import audits, ranges
from ridegauge.operators.audits import quality_profile, run_audit
from ridegauge.plans.audits_sql import MATCHING_RUN_AUDIT
from ridegauge.plans.inputs import Inputs
from ridegauge.sources.inputs import stream_table
from ridegauge.sources.landing import open_bucket
from ridegauge.sources.topic import FolderTopic
from ridegauge.streaming.entities import AttemptDeduplicator
from tests.compare import assert_matches_sql, assert_rows
from tests.rows import (
    DAY,
    T0,
    make_attempt,
    append_input_rows,
    epoch_to_datetime,
    to_csv_line,
    table,
    write_files,
)

N_ATTEMPTS = 160_000


@pytest.fixture(scope="module")
def busy_nights(spark, tmp_path_factory) -> DataFrame:
    """Five nights of matching runs, each pairing four requests with four drivers. The long IDs are synthetic."""
    attempts_df = spark.range(N_ATTEMPTS, numPartitions=1).selectExpr(
        "sha1(string(id DIV 16)) AS matching_id",
        "md5(string(id DIV 4)) AS request_id",
        "hash(id DIV 4, 1) / 1e11 AS request_latitude",
        "hash(id DIV 4, 2) / 1e11 AS request_longitude",
        "md5(concat(id DIV 16 % 500, '-', id % 4)) AS driver_id",
        "hash(id DIV 16, id % 4, 1) / 1e11 AS driver_latitude",
        "hash(id DIV 16, id % 4, 2) / 1e11 AS driver_longitude",
        "id % 7 = 0 AS is_match",
        f"{T0} + id DIV 32000 * {DAY} + id % 32000 DIV 16 * 10 AS computed_at",
        "timestamp_seconds(computed_at + 1) AS received_at",
    )
    path = f"{tmp_path_factory.mktemp('busy_nights')}/attempts"
    attempts_df.write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def tiny_ranges(monkeypatch) -> None:
    monkeypatch.setattr(ranges, "MAX_RANGE_ROWS", 5)


@pytest.fixture
def costs(spark, tmp_path_factory) -> Callable[[], AbstractContextManager[Counter]]:
    """Provide a context manager that collects task metrics from the Spark event log of the enclosed block.

    `moved` is the total bytes shuffled, spilled and written, and `memory` is the peak execution memory of any task.
    `rows_read` is the total rows scanned, and `dealt` is the maximum number of shuffle records read by one task.
    """
    scala_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        scala_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )

    @contextmanager
    def collect_metrics() -> Iterator[Counter]:
        log_dir = tmp_path_factory.mktemp("events")
        metrics = Counter()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            conf,
            scala_context.hadoopConfiguration(),
        )
        listener.start()
        scala_context.listenerBus().waitUntilEmpty()
        scala_context.addSparkListener(listener)
        try:
            yield metrics
            scala_context.listenerBus().waitUntilEmpty()
        finally:
            scala_context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "log").read_text().splitlines())
        for task in filter(None, (event.get("Task Metrics") for event in events)):
            shuffle_bytes = task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            metrics["moved"] += (
                shuffle_bytes
                + task["Disk Bytes Spilled"]
                + task["Output Metrics"]["Bytes Written"]
            )
            metrics["rows_read"] += task["Input Metrics"]["Records Read"]
            metrics["dealt"] = max(
                metrics["dealt"], task["Shuffle Read Metrics"]["Total Records Read"]
            )
            metrics["memory"] = max(metrics["memory"], task["Peak Execution Memory"])

    return collect_metrics


def test_deduplication_io_is_smaller_than_input_size(
    spark, costs, busy_nights, tmp_path
):
    io_bytes = 0
    for batch_df in (
        busy_nights.filter(f"computed_at < {T0 + 2 * DAY}"),
        busy_nights.filter(f"computed_at >= {T0 + DAY}"),
    ):
        batch_df.write.mode("append").parquet(f"{tmp_path}/inbox")
        with costs() as metrics:
            deduped_df = AttemptDeduplicator(
                stream_table(spark, "attempts", f"{tmp_path}/inbox"), f"{tmp_path}/out"
            ).catch_up()
        io_bytes += metrics["moved"]
    assert (
        deduped_df.count() == N_ATTEMPTS
        and busy_nights.drop("received_at").exceptAll(deduped_df).isEmpty()
    )
    assert 0 < io_bytes / N_ATTEMPTS < 145


def test_deduplication_is_exact_across_ranges_and_restart(spark, tmp_path, tiny_ranges):
    rows = [
        make_attempt(
            match=bool(i % 2), car=(i // 2 % 5 / 10, 0.0), at=T0 + i // 10 * 3600
        )
        for i in range(30)
    ]
    for batch in (rows[:20] * 2, rows[5:] * 3):
        append_input_rows(tmp_path, "attempts", batch)
        deduped_df = AttemptDeduplicator(
            Inputs(spark, str(tmp_path)).stream("attempts"), f"{tmp_path}/out"
        ).catch_up()
    assert_rows(deduped_df, [row[:9] for row in rows])


def test_quality_profile_memory_does_not_grow_with_task_input(
    spark, costs, busy_nights
):
    def measure_peak_memory(scale: int) -> int:
        scaled_df = busy_nights.withColumn(
            "shift", F.explode(F.lit(list(range(scale))))
        )
        with costs() as metrics:
            days = quality_profile(
                scaled_df.withColumn("computed_at", F.expr("computed_at + shift"))
            ).collect()
        assert sum(day.n_rows - day.n_repeats for day in days) == scale * N_ATTEMPTS
        return metrics["memory"]

    assert 0 < measure_peak_memory(8) < 1.2 * measure_peak_memory(1)


def test_duplicate_counts_are_exact_across_ranges(spark, tiny_ranges):
    driver_points = [
        (0.0, 0.0),
        (math.nan, 1.0),
        (None, 1.0),
        *[(i / 10, 1.0) for i in range(-5, 5)],
    ]
    rows = [
        make_attempt(None, car=point, delay=delay)
        for delay in (DAY, 1, 2)
        for point in driver_points
    ]
    rows.append(make_attempt(None, car=(-0.0, -0.0), delay=DAY))
    profile_df = quality_profile(table(spark, "attempts", rows)).withColumn(
        "received_day", F.day("received_day")
    )
    assert_rows(profile_df, [(5, 26, 26, 2, 0, 2, 13), (6, 14, 14, 1, 0, 2, 14)])


def test_match_probability_shuffles_historical_ids_once(spark, costs, busy_nights):
    with costs() as metrics:
        assert predictions.match_probability(busy_nights).count() == N_ATTEMPTS // 5
    assert 0 < metrics["moved"] / N_ATTEMPTS < 90


@pytest.mark.parametrize(
    "predict", [predictions.match_probability, predictions.request_failure]
)
def test_skew_handling_preserves_predictions(spark, monkeypatch, predict):
    rows = [
        make_attempt(
            f"r{step}-{i}",
            f"d{j}",
            i == j < 3,
            T0 + step * DAY // 2,
            (i / 90, step / 400),
            (j / 70, 0.0),
            f"m{size}",
        )
        for step in range(6)
        for size in (2, 5)
        for i in range(size)
        for j in range(size)
    ]
    attempts_df = table(spark, "attempts", rows + rows[::3])
    expected = predict(attempts_df).collect()
    assert len({row[-1] for row in expected}) > 1
    monkeypatch.setattr(predictions, "CROWDED_RUN", 20)
    monkeypatch.setattr(ranges, "MAX_RANGE_ROWS", 5)
    assert_rows(predict(attempts_df), expected)


def test_request_failure_does_not_materialize_or_reshuffle_pairs(
    spark, costs, busy_nights
):
    with costs() as metrics:
        assert predictions.request_failure(busy_nights).count() == N_ATTEMPTS // 20
    assert 0 < metrics["moved"] / N_ATTEMPTS < 110


def test_repair_scans_topic_once_to_reconcile_and_once_to_aggregate(
    spark, costs, two_squares, tmp_path
):
    n_lines = 20_000
    lines = [to_csv_line(make_attempt(f"r{i}")) for i in range(n_lines)]
    write_files(tmp_path / "bucket", {"data/a.csv": "\n".join(lines)})
    records = [
        ("matching-data", 0, i, epoch_to_datetime(T0), line)
        for i, line in enumerate(lines)
        if i % 100
    ]
    append_input_rows(tmp_path, "topic_records", records + records[:10])
    bucket = open_bucket(spark, f"{tmp_path}/bucket")
    topic = FolderTopic(spark, f"{tmp_path}/topic_records.parquet")
    with costs() as metrics:
        rates = repair(spark, bucket, topic, two_squares, f"{tmp_path}/out").collect()
    assert [(rate.total, rate.n_restored) for rate in rates] == [
        (n_lines, n_lines // 100)
    ] * 2
    # The third scan reads the consumed IDs.
    assert 0 < metrics["rows_read"] / n_lines < 3.5


def test_run_audit_shuffles_attempt_ids_once(costs, busy_nights):
    with costs() as metrics:
        assert len(run_audit(busy_nights).collect()) == N_ATTEMPTS // 16
    assert 0 < metrics["moved"] / N_ATTEMPTS < 60


def test_run_audit_splits_skewed_run_across_tasks(costs, busy_nights, many_tasks):
    with costs() as metrics:
        (run,) = run_audit(
            busy_nights.withColumns(
                {"matching_id": F.lit("m"), "computed_at": F.lit(T0)}
            )
        ).collect()
    assert run.n_rows == N_ATTEMPTS and 0 < metrics["dealt"] < N_ATTEMPTS / 3


def test_skew_handling_preserves_run_audit_results(
    spark, monkeypatch, odd_dir, tiny_ranges
):
    monkeypatch.setattr(audits, "CROWDED_RUN", 6)
    audit_df = run_audit(Inputs(spark, odd_dir).attempts())
    assert {run.n_rows > 6 for run in audit_df.collect()} == {False, True}
    assert_matches_sql(audit_df, MATCHING_RUN_AUDIT, odd_dir)


@pytest.mark.parametrize("crowded_run", [0, 4, 100])
def test_run_audit_handles_duplicates_nulls_and_empty_input(
    spark, monkeypatch, crowded_run
):
    monkeypatch.setattr(audits, "CROWDED_RUN", crowded_run)
    attempts_by_run = {
        "repeated": [
            ("a", "x", False),
            ("a", "x", True),
            ("a", "x", True),
            ("a", "y", False),
        ],
        "doubled": [
            ("a", "w", False),
            ("a", "x", True),
            ("a", "y", True),
            ("a", "z", True),
            ("b", "x", True),
        ],
        None: [(None, None, True), (None, "", True), ("", None, None)],
        "": [("a", "a", True), ("A", "a", False)],
    }
    rows = [
        make_attempt(*pair, run=run)
        for run, pairs in attempts_by_run.items()
        for pair in pairs
    ]
    expected = [
        ("repeated", T0, 4, 1, 2, 2, 0, 0, 0, False),
        ("doubled", T0, 5, 2, 4, 5, 3, 1, 1, False),
        (None, T0, 3, 2, 2, 3, 1, 1, 0, False),
        ("", T0, 2, 2, 1, 2, 0, 0, 0, True),
    ]
    assert_rows(run_audit(table(spark, "attempts", rows)), expected)
    assert run_audit(table(spark, "attempts", [])).isEmpty()
