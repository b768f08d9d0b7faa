"""Streaming jobs produce the same result regardless of how input is batched or where they are interrupted."""

import json
import math
import random
import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ridegauge.cli import STREAMING_VIEWS
from ridegauge.plans import streams_sql
from ridegauge.plans.inputs import Inputs
from ridegauge.sources.folders import Folder
from ridegauge.sources.inputs import table_location
from ridegauge.sources.landing import open_bucket
from ridegauge.sources.topic import FolderTopic
from ridegauge.streaming import results_sql
from ridegauge.streaming.entities import (
    DriverSessions,
    AttemptDeduplicator,
    UnservedAlerts,
)
from ridegauge.streaming.files import FilePublisher, SquareRates
from ridegauge.streaming.job import StreamJob
from ridegauge.streaming.outcomes import LookupOutcomes
from ridegauge.streaming.replies import LookupReplies
from ridegauge.streaming.topic_rates import BatchRates, RunningRates
from ridegauge.streaming.zone_rates import FinalPeriodRates
from tests import odd_city
from tests.compare import assert_matches_sql, assert_rows, run_cases_concurrently
from tests.rows import (
    DAY,
    T0,
    TWO_SQUARES,
    make_attempt,
    append_input_rows,
    epoch_to_datetime,
    to_csv_line,
    write_files,
)

MIDNIGHT = T0 + 4 * 3600


def make_topic_job_factory(
    job_constructor: Callable[..., StreamJob],
) -> Callable[[Inputs, str], StreamJob]:
    def build_job(tables: Inputs, output: str) -> StreamJob:
        return job_constructor(
            FolderTopic(tables.spark, table_location(tables.data_dir, "topic_records")),
            tables.zones(),
            output,
        )

    return build_job


def square_rates(tables: Inputs, output: str) -> StreamJob:
    return SquareRates(
        tables.spark, open_bucket(tables.spark, f"{tables.data_dir}/bucket"), output
    )


def replies(tables: Inputs, output: str) -> StreamJob:
    return make_topic_job_factory(
        partial(LookupReplies, tables.stream("lookup_calls"))
    )(tables, output)


JOBS = STREAMING_VIEWS | {
    "batches": make_topic_job_factory(BatchRates),
    "running": make_topic_job_factory(RunningRates),
    "squares": square_rates,
    "replies": replies,
}
EXPECTED_RESULT_SQL = {
    "final-rates": results_sql.FINAL_PERIOD_RATES,
    "sliding-rates": streams_sql.STREAM_SLIDING_RATES,
    "smoothed-rates": results_sql.SMOOTHED_RATES,
    "first-copies": results_sql.DEDUPLICATED_ATTEMPTS,
    "alerts": streams_sql.STREAM_UNSERVED_ALERTS,
    "sessions": streams_sql.STREAM_DRIVER_SESSIONS,
    "positions": streams_sql.STREAM_DRIVER_POSITIONS,
    "outcomes": streams_sql.STREAM_LOOKUP_OUTCOMES,
    "batches": streams_sql.AGGREGATE_TOPIC_BATCHES,
    "running": results_sql.RUNNING_RATES,
    "squares": results_sql.SQUARE_RATES,
    "replies": streams_sql.STREAM_LOOKUP_REPLIES,
}


@pytest.fixture(scope="module")
def fragile() -> Iterator[set[str]]:
    """Yield the set of folders where a failure is injected after each published load, before Spark commits the batch."""
    failing_folders = set()
    original_rename = Folder.rename

    def rename_then_fail(staged: Folder, target: Folder) -> None:
        original_rename(staged, target)
        if any(folder in target.location for folder in list(failing_folders)):
            raise OSError("the job dies here")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "rename", rename_then_fail)
        yield failing_folders


def restart_until_done(job_factory: Callable[[], StreamJob]) -> int:
    """Run new job instances until one catches up, and return the number of failed runs."""
    for failure_count in count():
        try:
            job_factory().catch_up()
            return failure_count
        except (StreamingQueryException, OSError) as error:
            assert "the job dies here" in str(error) and failure_count < 20


@pytest.fixture(scope="module")
def outcomes(
    request, spark, fragile, tmp_path_factory
) -> Iterator[dict[tuple, Future]]:
    tables = odd_city.build_tables(seed=2)
    root = tmp_path_factory.mktemp("streams")

    def shuffle_and_split(table_name: str) -> tuple[list, list]:
        rows = random.Random(table_name).sample(
            tables[table_name], len(tables[table_name])
        )
        return rows[: len(rows) // 2], rows[len(rows) // 2 :]

    def check_job(job_name: str) -> None:
        folder = root / job_name
        inputs = Inputs(spark, str(folder))
        output = f"{folder}/out"
        append_input_rows(folder, "zones", tables["zones"])
        for half in (0, 1):
            for table_name in (
                "attempts",
                "probes",
                "rate_history",
                "topic_records",
                "landing_files",
                "lookup_calls",
            ):
                append_input_rows(
                    folder, table_name, shuffle_and_split(table_name)[half]
                )
            write_files(
                folder / "bucket",
                {
                    key: text
                    for key, _, text in shuffle_and_split("landing_files")[half]
                },
            )
            assert (restart_until_done(lambda: JOBS[job_name](inputs, output)) > 0) == (
                output in fragile
            )
            fragile.add(output)
        fragile.remove(output)
        assert_matches_sql(
            JOBS[job_name](inputs, output).close(),
            EXPECTED_RESULT_SQL[job_name],
            str(folder),
        )

    yield from run_cases_concurrently(request, check_job)


@pytest.mark.parametrize("case", [(job_name,) for job_name in JOBS], ids="-".join)
def test_results_are_unaffected_by_out_of_order_input_restarts_and_crashes(
    outcomes, case
):
    outcomes[case].result()


def test_files_are_published_exactly_once_in_bounded_batches(
    spark, tmp_path, fragile, monkeypatch
):
    topic = FolderTopic(spark, f"{tmp_path}/topic")

    def make_publisher(run_id: str) -> FilePublisher:
        bucket = open_bucket(spark, f"{tmp_path}/bucket")
        return FilePublisher(
            spark, bucket, topic, f"{tmp_path}/out", files_per_fetch=2, run_id=run_id
        )

    write_files(
        tmp_path / "bucket",
        {
            "data/m.csv": "a\nb\n",
            "data/_n.csv": "c",
            "data/o.csv": "d",
            "data/p.csv": "",
        },
    )
    make_publisher("first").catch_up()
    assert len(list(tmp_path.glob("topic/load=*"))) == 2

    write_files(tmp_path / "bucket", {"data/a copy.csv": "a\nb\n"})
    fragile.add(str(tmp_path))
    monkeypatch.chdir(tmp_path / "bucket")
    assert restart_until_done(lambda: make_publisher("second")) == 2
    expected = [
        *[(line, "first") for line in "abcd"],
        *[(line, "second") for line in "ab"],
    ]
    assert_rows(
        make_publisher("third").catch_up().select("payload", "run_id"), expected
    )


def test_catch_up_terminates_while_files_keep_arriving(spark, tmp_path):
    class FileGeneratingTopic(FolderTopic):
        def publish(self, messages, load_id):
            write_files(tmp_path / "bucket", {f"data/{load_id}.csv": "next"})
            super().publish(messages, load_id)

    write_files(tmp_path / "bucket", {"data/a.csv": "first"})
    topic = FileGeneratingTopic(spark, f"{tmp_path}/topic")
    job = FilePublisher(
        spark, open_bucket(spark, f"{tmp_path}/bucket"), topic, f"{tmp_path}/out"
    )
    assert [job.catch_up().count() for _ in range(2)] == [1, 2]


def test_running_job_ingests_new_files(spark, tmp_path):
    write_files(tmp_path / "bucket", {"data/a.csv": "first"})
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    queries = FilePublisher(
        spark, open_bucket(spark, f"{tmp_path}/bucket"), topic, f"{tmp_path}/out"
    ).start()
    try:
        deadline = time.monotonic() + 120
        while (
            published_count := topic.read().count()
        ) < 2 and time.monotonic() < deadline:
            if published_count and not (tmp_path / "bucket/data/b.csv").exists():
                (tmp_path / "bucket/data/b.csv").hardlink_to(
                    tmp_path / "bucket/data/a.csv"
                )
            time.sleep(0.2)
    finally:
        for query in queries:
            query.stop()
    assert_rows(topic.read().select("object_key"), [("data/a.csv",), ("data/b.csv",)])


def test_output_and_state_written_per_batch_stay_constant(spark, tmp_path, two_squares):
    for batch in range(50):
        ticks = range(20 * batch, 20 * batch + 20)
        records = [
            (
                "matching-data",
                0,
                tick,
                epoch_to_datetime(T0 + tick),
                to_csv_line(make_attempt(at=T0 + tick)),
            )
            for tick in ticks
        ]
        append_input_rows(tmp_path, "topic_records", records)
    topic = FolderTopic(spark, f"{tmp_path}/topic_records.parquet", batch_bytes=1)
    assert (
        RunningRates(topic, two_squares, f"{tmp_path}/out").catch_up().count() == 2000
    )
    for table_name, rows_per_load in [("rates", 40), ("consumed", 20)]:
        loads = [
            list(load.rglob("*.parquet"))
            for load in tmp_path.glob(f"out/{table_name}/load=*")
        ]
        assert len(loads) == 50 and all(len(files) <= 2 for files in loads)
        assert {
            sum(pq.read_metadata(file).num_rows for file in files) for files in loads
        } == {rows_per_load}


def test_stream_handles_extreme_values_and_quarantines_malformed_lines(spark, tmp_path):
    # Synthetic data: valid lines at the limits of their types, plus one malformed line.
    lines = [
        f"m,r,1e308,-1e308,d,0,0,true,{timestamp}"
        for timestamp in (2**63 - 1, -(2**63), T0)
    ]
    write_files(tmp_path / "bucket", {"data/a.csv": "\n".join([*lines, "m,r,1,2"])})
    job = SquareRates(
        spark, open_bucket(spark, f"{tmp_path}/bucket"), f"{tmp_path}/out"
    )
    assert ("driver", 0, 0, T0, 1, 1, 1.0) in job.catch_up().collect()
    assert_rows(job.quarantine.read(), [("data/a.csv", "m,r,1,2", "field_count")])


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path):
    for request in "aba":
        append_input_rows(tmp_path, "attempts", [make_attempt(request)])
    deduplicated_df = AttemptDeduplicator(
        Inputs(spark, str(tmp_path)).stream("attempts", batch_bytes=1),
        f"{tmp_path}/out",
    ).catch_up()
    assert_rows(deduplicated_df.select("request_id"), [("a",), ("b",)])
    assert len(list(tmp_path.glob("out/attempts/load=*"))) == 3


def append_and_run_job(
    spark,
    folder: Path,
    job_factory: Callable[..., StreamJob],
    rows: list[tuple],
    *job_args,
) -> StreamJob:
    """Append attempts, then run a new job instance on the same location until it catches up."""
    append_input_rows(folder, "attempts", rows)
    job = job_factory(
        Inputs(spark, str(folder)).stream("attempts"), *job_args, f"{folder}/out"
    )
    job.catch_up()
    return job


def test_alert_is_opened_updated_closed_and_retracted(spark, tmp_path):
    def append_and_collect_alerts(*rows: tuple) -> list:
        return (
            append_and_run_job(spark, tmp_path, UnservedAlerts, rows)
            .result()
            .drop("request_id")
            .collect()
        )

    assert append_and_collect_alerts(
        make_attempt(), make_attempt(at=T0 + 59), make_attempt(at=T0 + 60)
    ) == [(T0, T0 + 60, None, "open")]
    assert append_and_collect_alerts(
        make_attempt(at=T0 - DAY), make_attempt(match=True, at=T0 + 70)
    ) == [(T0 - DAY, T0, T0 + 70, "closed")]
    assert append_and_collect_alerts(make_attempt(match=True)) == []


def test_late_tick_merges_two_sessions_across_midnight(spark, tmp_path):
    first_run = append_and_run_job(
        spark,
        tmp_path,
        DriverSessions,
        [make_attempt(at=MIDNIGHT - 310), make_attempt(at=MIDNIGHT + 290)],
    )
    assert first_run.result().count() == 2
    second_run = append_and_run_job(
        spark,
        tmp_path,
        DriverSessions,
        [make_attempt(at=MIDNIGHT - 10), make_attempt(match=True, at=MIDNIGHT + 290)],
    )
    assert second_run.result().collect() == [
        ("d", MIDNIGHT - 310, MIDNIGHT + 290, 3, 1)
    ]


def test_response_uses_multi_day_lookback_and_is_updated_by_batches_preceding_the_call(
    spark, tmp_path
):
    def make_record(
        offset: int, age_seconds: int, appended_after_seconds: int, match: bool
    ) -> tuple:
        return (
            "matching-data",
            0,
            offset,
            epoch_to_datetime(T0 + appended_after_seconds),
            to_csv_line(make_attempt(match=match, at=T0 - age_seconds)),
        )

    def make_lookup_call(precision: int) -> tuple:
        body = {
            "point": {"longitude": 0.5, "latitude": 0.5},
            "computeAt": T0,
            "precision": precision,
            "smoothing": 0.5,
        }
        return precision, epoch_to_datetime(T0), "request", json.dumps(body)

    def append_and_get_responses(*records: tuple):
        append_input_rows(tmp_path, "topic_records", records)
        return replies(Inputs(spark, str(tmp_path)), f"{tmp_path}/out").catch_up()

    append_input_rows(tmp_path, "zones", TWO_SQUARES)
    append_input_rows(
        tmp_path, "lookup_calls", [make_lookup_call(1), make_lookup_call(3)]
    )
    assert_rows(
        append_and_get_responses(make_record(0, 9 * DAY, -9 * DAY, True)),
        [(1, 1, 0.5), (3, 1, 0.5)],
    )
    # The second record belongs to the batch that starts at call time, so it is not visible to the calls.
    assert_rows(
        append_and_get_responses(
            make_record(1, 20, -1, False), make_record(2, 10, 0, True)
        ),
        [(1, 1, 0.0), (3, 2, 0.25)],
    )


def probe(
    probe_id: int,
    as_of: int | None = T0,
    point: tuple | None = (0.5, 0.5),
    side="request",
) -> tuple:
    return (
        probe_id,
        side,
        point and dict(zip(("longitude", "latitude"), point)),
        as_of,
        1,
        0.5,
    )


def make_lookup_outcomes_job(spark, folder: Path, **job_kwargs) -> LookupOutcomes:
    inputs = Inputs(spark, str(folder))
    return LookupOutcomes(
        inputs.stream("probes"),
        inputs.stream("attempts"),
        f"{folder}/out",
        **job_kwargs,
    )


def test_outcomes_join_adds_each_tick_count_to_state_once(spark, tmp_path):
    append_input_rows(
        tmp_path, "attempts", [make_attempt(at=T0 + second) for second in range(500)]
    )
    append_input_rows(tmp_path, "probes", [probe(1)])
    queries = make_lookup_outcomes_job(spark, tmp_path).start()
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    state_operators = [
        operator
        for progress in queries[-1].recentProgress
        for operator in progress.stateOperators
    ]
    assert sum(operator.numRowsUpdated for operator in state_operators) == 2 * 500 + 5


@pytest.mark.parametrize("horizon", [300, 7])
def test_outcome_covers_full_horizon_from_any_offset_in_a_time_bucket(
    spark, tmp_path, horizon
):
    ticks, starts = range(-100, 400), range(-160, 160)
    append_input_rows(
        tmp_path,
        "attempts",
        [make_attempt(match=tick % 3 == 0, at=tick) for tick in ticks],
    )
    append_input_rows(tmp_path, "probes", [probe(start, start) for start in starts])
    matches_by_start = {
        start: [tick % 3 == 0 for tick in ticks if start < tick <= start + horizon]
        for start in starts
    }
    result_df = make_lookup_outcomes_job(spark, tmp_path, horizon=horizon).catch_up()
    assert_rows(
        result_df.drop("rate"),
        [
            (start, sum(matches), len(matches))
            for start, matches in matches_by_start.items()
        ],
    )


def test_outcomes_handle_edge_case_and_duplicate_probes(spark, tmp_path):
    max_long = 2**63 - 1
    max_timestamp_attempt = (*make_attempt()[:8], max_long, epoch_to_datetime(T0))
    rows = [
        make_attempt(match=True, at=T0 + 1),
        make_attempt(None, at=T0 + 1),
        make_attempt(at=300, pickup=(0.0, 0.0)),
        max_timestamp_attempt,
    ]
    probes_with_nulls = [
        probe(2, point=None),
        probe(3, side=None),
        probe(4, None, (None, None)),
    ]
    for probes in (
        [probe(1), probe(1), *probes_with_nulls],
        [probe(5, 0, (math.nan, 0.0)), probe(6, max_long - 1), probe(7, -max_long)],
    ):
        append_input_rows(tmp_path, "attempts", rows)
        append_input_rows(tmp_path, "probes", probes)
        result_df = make_lookup_outcomes_job(spark, tmp_path).catch_up()
    assert_rows(
        result_df,
        [
            (1, 4, 4, 1.0),
            (4, 0, 2, 0.0),
            (6, 0, 2, 0.0),
            *[(i, 0, 0, None) for i in (3, 5, 7)],
        ],
    )


def collect_published_totals(job: FinalPeriodRates) -> list:
    return sorted(
        job.result()
        .filter("side = 'request'")
        .select("period_start", "total")
        .collect()
    )


def test_period_is_published_only_after_being_marked_complete(
    spark, tmp_path, two_squares
):
    for row in [
        make_attempt(at=T0 + DAY),
        make_attempt(delay=900),
        make_attempt(delay=900.001),
        make_attempt(),
        make_attempt(at=T0 + 300),
    ]:
        append_input_rows(tmp_path, "attempts", [row])
    attempts_stream = Inputs(spark, str(tmp_path)).stream("attempts", batch_bytes=1)
    job = FinalPeriodRates(attempts_stream, two_squares, f"{tmp_path}/out")
    assert job.complete_until(T0 + 900).isEmpty()
    job.complete_until(T0 + 901)
    assert collect_published_totals(job) == [(T0, 2)]
    for _ in range(2):
        job.close()
    assert collect_published_totals(job) == [(T0, 2), (T0 + 300, 1), (T0 + DAY, 1)]
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("out/rates/**/*.parquet")
        )
        == 6
    )
    assert job.set_aside.read().count() == 1


def test_ordered_source_finalizes_periods_automatically_and_fails_on_out_of_order_input(
    spark, tmp_path, two_squares
):
    ordered_job_factory = partial(FinalPeriodRates, disorder=0)
    assert (
        collect_published_totals(
            append_and_run_job(
                spark,
                tmp_path,
                ordered_job_factory,
                [make_attempt(), make_attempt(delay=900)],
                two_squares,
            )
        )
        == []
    )
    rows = [
        make_attempt(delay=900),
        make_attempt(delay=900.001),
        make_attempt(at=T0 + 600),
    ]
    assert collect_published_totals(
        append_and_run_job(spark, tmp_path, ordered_job_factory, rows, two_squares)
    ) == [(T0, 3)]
    with pytest.raises(StreamingQueryException, match="OutOfOrderError"):
        append_and_run_job(
            spark, tmp_path, ordered_job_factory, [make_attempt()], two_squares
        )
