"""Tests for the batch jobs and their CLI. The malformed lines are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from ridegauge import cli
from ridegauge.jobs import ingest, store
from ridegauge.jobs.repair import repair
from ridegauge.sources.documents import DocumentStore
from ridegauge.sources.inputs import read_table
from ridegauge.sources.landing import list_files, open_bucket, read_files
from ridegauge.sources.rate_store import RateStore
from ridegauge.sources.stored import StoredTable
from ridegauge.sources.topic import FolderTopic
from tests.compare import assert_rows
from tests.rows import (
    DAY,
    T0,
    TWO_SQUARES,
    make_attempt,
    box,
    append_input_rows,
    to_geojson,
    epoch_to_datetime,
    to_csv_line,
    table,
    wkt,
    write_files,
)

HIT = to_csv_line(make_attempt(match=True))
MISS = to_csv_line(make_attempt())
FILES = {
    "data/a.csv": f"{HIT}\r\n{MISS}\r\n",
    "data/_b.csv": f"{MISS}\nbroken\n{MISS}",
    "data/c.csv": "",
    "old/d.csv": HIT,
}
BODY = json.dumps(
    {
        "point": {"longitude": 0.5, "latitude": 0.5},
        "computeAt": T0,
        "precision": 3,
        "smoothing": 0.5,
    }
)


@pytest.fixture
def site(spark, tmp_path) -> Path:
    """Create a working directory containing a bucket, a zone file and a lookup call log."""
    write_files(tmp_path / "bucket", FILES)
    write_files(
        tmp_path,
        {
            "zones.psv": "".join(f"{text}|{name}\n" for name, text in TWO_SQUARES)
            + "no polygon|x\n"
        },
    )
    calls = [("request", BODY), ("request", "{"), ("request", "{}"), ("rider", BODY)]
    append_input_rows(
        tmp_path,
        "lookup_calls",
        [(i, epoch_to_datetime(T0), *call) for i, call in enumerate(calls)],
    )
    return tmp_path


def run(command: str, work_dir: Path) -> None:
    """Run a CLI command, replacing each `@` with the path of `work_dir`."""
    cli.main([arg.replace("@", str(work_dir)) for arg in command.split()])


def read_json_lines(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for file in sorted(directory.glob("part-*"))
        for line in file.read_text().splitlines()
    ]


def test_publish_aggregate_lookup_and_export_round_trip(site, capsys):
    run("publish @/bucket @/topic", site)
    run("aggregate @/topic @/zones.psv @/live --once", site)
    run(f"lookup @/live/rates request 0.5 0.5 {T0} --alpha 0.5", site)
    assert json.loads(capsys.readouterr().out) == {"n_rates": 1, "result": 0.125}

    run("export @/live/rates @/documents", site)
    document = {
        "polygonName": "west",
        "computeAt": T0,
        "rate": 0.25,
        "polygon": to_geojson(box(0, 0, 1, 1)),
    }
    assert (
        read_json_lines(site / "documents/requestRate")
        == read_json_lines(site / "documents/driverRate")
        == [document]
    )

    run("import-history @/documents @/history", site)
    run(f"lookup @/history request 0.5 0.5 {T0} --alpha 0.5", site)
    assert json.loads(capsys.readouterr().out) == {"n_rates": 1, "result": 0.125}


def test_resend_publishes_only_missing_attempts(spark, site):
    run("publish @/bucket @/topic --file-limit 1", site)
    for _ in range(2):
        run("resend @/bucket @/topic", site)
    payloads_df = FolderTopic(spark, f"{site}/topic").read().select("payload")
    assert_rows(payloads_df, [(MISS,), ("broken",), (MISS,), (HIT,), (MISS,)])


def test_repaired_rates_match_lossless_publish(spark, site):
    write_files(site / "bucket", {"data/z.csv": f"{HIT}\n" * 5000 + "lost and broken"})
    for name, limit in [("clean", -1), ("lossy", 1)]:
        run(f"publish @/bucket @/{name}-topic --file-limit {limit}", site)
        run(f"aggregate @/{name}-topic @/zones.psv @/{name} --once", site)
    for _ in range(2):
        run("repair @/bucket @/lossy-topic @/zones.psv @/lossy", site)
    expected, repaired = (
        RateStore(spark, f"{site}/{name}/rates").read().collect()
        for name in ("clean", "lossy")
    )
    assert sorted(repaired) == sorted(expected) and (
        expected[0].matched,
        expected[0].total,
    ) == (5001, 5004)
    assert_rows(
        StoredTable(spark, f"{site}/lossy/unsent_invalid", "line_text string").read(),
        [("lost and broken",)],
    )


def repair_and_get_counts(spark, work_dir: Path, zones) -> list:
    """Run the repair job on the topic records in `work_dir` and return the request-side counts."""
    bucket = open_bucket(spark, f"{work_dir}/bucket")
    topic = FolderTopic(spark, f"{work_dir}/topic_records.parquet")
    rates_df = repair(spark, bucket, topic, zones, f"{work_dir}/out")
    return (
        rates_df.filter("side = 'request'")
        .select("matched", "total", "n_restored")
        .collect()
    )


def test_repair_restores_empty_topic_and_accumulates_restored_count(
    spark, site, two_squares
):
    append_input_rows(site, "topic_records", [])
    assert repair_and_get_counts(spark, site, two_squares) == [(1, 4, 4)]
    write_files(site / "bucket", {"data/z.csv": f"{HIT}\n" * 3})
    append_input_rows(
        site, "topic_records", [("matching-data", 0, 0, epoch_to_datetime(T0), HIT)]
    )
    for _ in range(2):
        assert repair_and_get_counts(spark, site, two_squares) == [(4, 7, 6)]


def test_repair_handles_null_payloads_and_duplicate_record_ids(
    spark, site, two_squares
):
    payloads = [
        (0, MISS),
        (0, MISS),
        (1, None),
        (1, None),
        (2, HIT),
        (2, "cut"),
        (3, ""),
    ]
    append_input_rows(
        site,
        "topic_records",
        [
            ("matching-data", 0, offset, epoch_to_datetime(T0), text)
            for offset, text in payloads
        ],
    )
    assert repair_and_get_counts(spark, site, two_squares) == [(1, 4, 2)]
    quarantine = StoredTable(
        spark,
        f"{site}/out/quarantine",
        "record_offset bigint, payload string, reason string",
    )
    assert_rows(
        quarantine.read(),
        [(1, None, "no_payload"), (2, "cut", "field_count"), (3, "", "field_count")],
    )


@pytest.mark.parametrize(
    "settings", ["--rates-format orc", '--rates-format csv --rates-options {"sep":";"}']
)
def test_rate_retains_original_polygon_when_zone_changes(site, capsys, settings):
    for night, (ring, line) in enumerate(
        [(box(0, 0, 1, 1), HIT), (box(0.4, 0.4, 3, 3), MISS)]
    ):
        write_files(
            site, {"zones.psv": f"{wkt(ring)}|west", f"night{night}/data.csv": line}
        )
        run(f"publish @/night{night} @/topic", site)
        run(f"aggregate @/topic @/zones.psv @/live --once {settings}", site)
    for coord, n_rates, result in [
        (0.1, 1, 0.5),
        (0.5, 2, 0.5),
        (2.0, 1, 0.0),
        (4.0, 0, 0.0),
    ]:
        run(
            f"lookup @/live/rates request {coord} {coord} {T0} --alpha 0.5 {settings}",
            site,
        )
        assert json.loads(capsys.readouterr().out) == {
            "n_rates": n_rates,
            "result": result,
        }
    run(f"export @/live/rates @/documents {settings}", site)
    polygons = {
        document["rate"]: document["polygon"]
        for document in read_json_lines(site / "documents/requestRate")
    }
    assert polygons == {
        1.0: to_geojson(box(0, 0, 1, 1)),
        0.0: to_geojson(box(0.4, 0.4, 3, 3)),
    }


def test_migration_resumes_after_interruption_and_detects_target_mismatch(
    spark, site, capsys
):
    rows = [
        (i, side, " Zoné", T0, 1 / 3, to_geojson(box(0, 0, 1, 1)))
        for i, side in enumerate(["request", "driver"] * 2)
    ]
    source_df = table(spark, "rate_history", rows)
    target = DocumentStore(spark, f"{site}/moved", "orc")
    target.write(source_df, "driver")
    for _ in range(2):
        assert sorted(store.migrate(source_df, target).collect()) == sorted(
            source_df.collect()
        )
    run(f"lookup @/moved driver 0.5 0.5 {T0} --alpha 1 --rates-format orc", site)
    assert json.loads(capsys.readouterr().out) == {"n_rates": 2, "result": 1 / 3}
    run(
        'migrate @/moved @/again --rates-format orc --output-collections {"request":"a","driver":"b"}',
        site,
    )
    assert sorted(
        document["docId"] for document in read_json_lines(site / "again/b")
    ) == [1, 3]
    with pytest.raises(store.MigrationError):
        store.migrate(source_df.replace(" Zoné", "Zoné"), target)


def test_archive_is_idempotent_and_appends_for_later_cutoff(spark, site):
    rings = [box(0, 0, 2, 2), *[box(0, 0, 1, 1)] * 5]
    append_input_rows(
        site,
        "rate_history",
        [
            (i, "request", "west", i, 0.5, to_geojson(ring))
            for i, ring in enumerate(rings)
        ],
    )
    for source, cutoff, archived_ids in [
        ("rate_history.parquet", 3, [1]),
        ("live", 3, [1]),
        ("live", 5, [1, 2, 3]),
    ]:
        run(f"archive @/{source} @/live @/archive {cutoff} --depth 1", site)
        for tier, ids in [
            ("live", {*range(6)} - {*archived_ids}),
            ("archive", archived_ids),
        ]:
            assert_rows(
                read_table(spark, "rate_history", f"{site}/{tier}").select("doc_id"),
                [(i,) for i in ids],
            )


def test_strict_aggregation_fails_on_invalid_message(spark, site):
    run("publish @/bucket @/topic --file-limit 1", site)
    with pytest.raises(PySparkException, match="offset 1: field_count"):
        run("aggregate @/topic @/zones.psv @/live --once --fail-on-bad-line", site)
    assert RateStore(spark, f"{site}/live/rates").read().isEmpty()


def test_end_to_end_command_runs_full_pipeline(spark, site):
    run("end-to-end @/bucket @/zones.psv @/lookup_calls.parquet @/out", site)
    assert read_json_lines(site / "out/replies") == [
        {"call_id": 0, "status": 200, "n_rates": 1, "result": 0.125}
    ]
    rejected_calls = read_json_lines(site / "out/refused")
    assert {
        call["call_id"]: call["status"] for call in rejected_calls if call["error"]
    } == {1: 400, 2: 500, 3: 404}
    quarantined_df = spark.read.parquet(f"{site}/out/invalid_lines").select(
        "object_key", "payload", "reason"
    )
    assert_rows(quarantined_df, [("data/_b.csv", "broken", "field_count")])


@pytest.mark.parametrize(("limit", "payloads"), [(0, []), (1, [MISS, "broken", MISS])])
def test_publish_respects_file_limit(spark, site, limit, payloads):
    run(f"publish @/bucket @/topic --topic trial --file-limit {limit}", site)
    assert_rows(
        FolderTopic(spark, f"{site}/topic", "trial").read().select("payload"),
        [(text,) for text in payloads],
    )


def test_publish_fails_when_directory_cannot_be_listed(spark, site):
    with pytest.raises(PySparkException, match="nowhere"):
        run("publish @/nowhere @/topic", site)
    assert FolderTopic(spark, f"{site}/topic").read().isEmpty()


def test_lookup_fails_when_rate_store_is_missing(site):
    with pytest.raises(FileNotFoundError, match="no rate store"):
        run(f"lookup @/nowhere request 0.5 0.5 {T0}", site)


def test_strict_load_rejects_entire_file_with_invalid_line(spark, site):
    with pytest.raises(ingest.BadLineError, match="data/_b.csv: line 2"):
        run("strict-load @/bucket @/out --fail-on-bad-line", site)
    run("strict-load @/bucket @/out", site)
    loaded_df = spark.read.parquet(f"{site}/out/attempts").select(
        "object_key", "is_match"
    )
    assert_rows(loaded_df, [("data/a.csv", True), ("data/a.csv", False)])
    assert_rows(
        spark.read.parquet(f"{site}/out/refused").select("file_text"),
        [(FILES["data/_b.csv"],)],
    )


def test_line_numbers_continue_across_file_chunks(spark, site):
    write_files(site / "large", {"data.csv": f"{HIT}\n" * 20 + f"broken\n{HIT}"})
    bucket = open_bucket(spark, f"{site}/large")
    report_df = ingest.load_files_strict(
        read_files(list_files(spark, bucket), bucket, chunk_bytes=100), f"{site}/out"
    )
    assert_rows(report_df, [("data.csv", 22, 1, 21, 0)])


def test_backfill_overwrites_only_requested_date_range(spark, site):
    append_input_rows(
        site / "old", "attempts", [make_attempt(at=T0 + day * DAY) for day in range(4)]
    )
    append_input_rows(
        site / "new",
        "attempts",
        [make_attempt(match=True, at=T0 + day * DAY) for day in (0, 1, 3)],
    )
    run("load-zones @/zones.psv @/loaded", site)
    assert_rows(
        spark.read.parquet(f"{site}/loaded/refused"),
        [(3, "no polygon|x", "bad_polygon")],
    )
    run("backfill @/old/attempts.parquet @/loaded/zones @/rates", site)
    run(
        "backfill @/new/attempts.parquet @/loaded/zones @/rates --first-day 2025-05-06 --last-day 2025-05-07",
        site,
    )
    rates_df = (
        RateStore(spark, f"{site}/rates")
        .read()
        .filter("side = 'request'")
        .select("rate_day", "rate")
    )
    assert_rows(
        rates_df,
        [(date(2025, 5, 5), 0.0), (date(2025, 5, 6), 1.0), (date(2025, 5, 8), 0.0)],
    )


def test_merging_late_attempts_is_idempotent(spark, tmp_path, two_squares):
    rate_store = RateStore(spark, str(tmp_path))
    store.backfill(
        table(spark, "attempts", [make_attempt(match=True)]), two_squares, rate_store
    )
    for previous_rate, outcome in [(1.0, "updated"), (1 / 3, "kept")]:
        merged_df = store.merge_attempts(
            table(spark, "attempts", [make_attempt()] * 2),
            two_squares,
            rate_store,
            "late",
        )
        assert_rows(
            merged_df.select("rate", "previous_rate", "outcome"),
            [(1 / 3, previous_rate, outcome)] * 2,
        )


def test_in_place_compaction_is_idempotent(spark, site):
    square = to_geojson(box(0, 0, 1, 1))
    append_input_rows(
        site,
        "rate_history",
        [
            (i, "request", "west", T0, rate, square)
            for i, rate in enumerate([0.5, 0.5, 1.0])
        ],
    )
    run("compact @/rate_history.parquet @/compacted", site)
    run("compact @/compacted @/compacted", site)
    assert_rows(
        read_table(spark, "rate_history", f"{site}/compacted").select("doc_id", "rate"),
        [(0, 0.5), (2, 1.0)],
    )
    run("answer @/lookup_calls.parquet @/compacted @/out", site)
    assert [
        response["result"] for response in read_json_lines(site / "out/replies")
    ] == [0.5]


def test_cli_runs_named_query(spark, site):
    run("query decode_lookup_calls @ --output @/out", site)
    assert spark.read.parquet(f"{site}/out").count() == 4
