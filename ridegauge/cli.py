"""Command-line interface. Each subcommand is a function whose parameters define its CLI arguments."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridegauge.functions.clock import PERIOD_SECONDS
from ridegauge.jobs import answers, ingest, store
from ridegauge.jobs import repair as repairs
from ridegauge.operators import history
from ridegauge.operators.attempts import SIDES, filter_valid_attempts
from ridegauge.operators.spatial import ShapeIndex
from ridegauge.operators.zones import parse_draft_zones, index_zones
from ridegauge.plans.catalog import get_named_queries
from ridegauge.plans.inputs import Inputs
from ridegauge.session import build_session
from ridegauge.sources.documents import COLLECTIONS, DocumentStore
from ridegauge.sources.folders import Folder
from ridegauge.sources.inputs import read_table, stream_table
from ridegauge.sources.landing import PREFIX, list_files, open_bucket, read_files
from ridegauge.sources.rate_store import RateStore
from ridegauge.sources.topic import TOPIC, open_topic
from ridegauge.streaming.entities import (
    DriverPositions,
    DriverSessions,
    AttemptDeduplicator,
    UnservedAlerts,
)
from ridegauge.streaming.files import FILES_PER_FETCH, FilePublisher, SquareRates
from ridegauge.streaming.job import StreamJob
from ridegauge.streaming.outcomes import LookupOutcomes
from ridegauge.streaming.replies import LookupReplies
from ridegauge.streaming.topic_rates import BATCH_SECONDS, BatchRates, RunningRates
from ridegauge.streaming.zone_rates import FinalPeriodRates, SlidingRates, SmoothedRates

STREAMING_VIEWS: dict[str, Callable[[Inputs, str], StreamJob]] = {
    "final-rates": lambda tables, output: FinalPeriodRates(
        tables.stream("attempts"), tables.zones(), output
    ),
    "sliding-rates": lambda tables, output: SlidingRates(
        tables.stream("attempts"), tables.zones(), output
    ),
    "smoothed-rates": lambda tables, output: SmoothedRates(
        tables.stream("rate_history"), output
    ),
    "first-copies": lambda tables, output: AttemptDeduplicator(
        tables.stream("attempts"), output
    ),
    "alerts": lambda tables, output: UnservedAlerts(tables.stream("attempts"), output),
    "sessions": lambda tables, output: DriverSessions(
        tables.stream("attempts"), output
    ),
    "positions": lambda tables, output: DriverPositions(
        tables.stream("attempts"), tables.zones(), output
    ),
    "outcomes": lambda tables, output: LookupOutcomes(
        tables.stream("probes"), tables.stream("attempts"), output
    ),
}

# argparse settings and help text for each command parameter.
_OPTIONS = {
    "alpha": {"type": float, "help": "the smoothing factor"},
    "anonymous": {
        "action": "store_true",
        "help": "read an S3 bucket without credentials",
    },
    "archive_table": {"help": "the table that old documents are added to"},
    "as_of": {"type": int, "help": "epoch seconds; later rates are ignored"},
    "attempts": {"help": "a Parquet table of attempts"},
    "batch_seconds": {"type": int, "help": "the length of a batch"},
    "broker": {
        "help": "kafka://host:port[,host:port], or a folder that stands in for a broker"
    },
    "calls": {"help": "a Parquet log of lookup calls"},
    "close": {
        "action": "store_true",
        "help": "the input has ended: catch up, publish what is still open, and stop",
    },
    "complete_until": {
        "type": int,
        "help": "epoch seconds; all attempts received before are there: publish and stop",
    },
    "cutoff": {"type": int, "help": "epoch seconds; earlier documents are old"},
    "data_dir": {"help": "a folder of input tables, each named <table>.parquet"},
    "depth": {
        "type": int,
        "help": "how many old documents of each side, zone and polygon stay",
    },
    "disorder": {
        "type": int,
        "help": "attempts arrive in order, within so many seconds: publish as time passes",
    },
    "documents": {"help": "a folder with the collections requestRate and driverRate"},
    "fail_on_bad_line": {
        "action": "store_true",
        "help": "fail, saying where, instead of quarantining",
    },
    "file_limit": {
        "type": int,
        "help": "read only so many files, the first by name; negative reads all",
    },
    "files_per_fetch": {"type": int, "help": "the most files in one micro-batch"},
    "first_day": {"type": date.fromisoformat, "help": "the first UTC day to redo"},
    "folder": {"help": "the folder or bucket in which the matcher's files land"},
    "interval": {"type": int, "help": "seconds between two looks for new input"},
    "last_day": {"type": date.fromisoformat, "help": "the last UTC day to redo"},
    "latitude": {"type": float},
    "load_id": {
        "help": "a name for this load; a name that the store has seen changes nothing"
    },
    "longitude": {"type": float},
    "name": {
        "choices": list(get_named_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "once": {"action": "store_true", "help": "process what is there and stop"},
    "output": {"help": "where the job keeps its results and its progress"},
    "output_collections": {
        "type": json.loads,
        "help": "the name of each side's collection, as a JSON object",
    },
    "output_format": {"help": "a file format of Spark that takes nested columns"},
    "output_options": {
        "type": json.loads,
        "help": "that format's options, as a JSON object",
    },
    "p": {"type": int, "help": "how many of the newest rates to use; 0 uses all"},
    "per_batch": {
        "action": "store_true",
        "help": "append each batch's own rates instead of merging them",
    },
    "period": {"type": int, "help": "the length of a period in seconds"},
    "prefix": {"help": "what the keys of the wanted files start with"},
    "rates": {"help": "a rate store, or rate documents in a table or in collections"},
    "rates_collections": {
        "type": json.loads,
        "help": "the name of each side's collection, as a JSON object",
    },
    "rates_format": {"help": "the file format of the rate store or of the collections"},
    "rates_options": {
        "type": json.loads,
        "help": "that format's options, as a JSON object",
    },
    "region": {
        "help": "the region of an S3 bucket, if the session's fs.s3a settings do not give it"
    },
    "side": {"choices": SIDES},
    "topic": {"help": "the topic's name"},
    "view": {"choices": list(STREAMING_VIEWS)},
    "zone_file": {"help": "a text file of polygon|name lines"},
    "zones": {
        "help": "a Parquet table of zones, or a .psv, .csv or .txt file of polygon|name lines"
    },
}


def publish(
    spark,
    folder,
    broker,
    topic=TOPIC,
    prefix=PREFIX,
    region=None,
    anonymous=False,
    file_limit=-1,
):
    """Publish each line of the matcher's files as a separate message."""
    bucket = open_bucket(spark, folder, prefix, region, anonymous)
    ingest.publish_files(spark, bucket, open_topic(spark, broker, topic), file_limit)


def follow(
    spark,
    folder,
    broker,
    output,
    topic=TOPIC,
    prefix=PREFIX,
    files_per_fetch=FILES_PER_FETCH,
    interval=5,
    once=False,
):
    """Continuously publish new files, resuming after a restart without sending duplicates."""
    bucket = open_bucket(spark, folder, prefix)
    _run_stream_job(
        FilePublisher(
            spark, bucket, open_topic(spark, broker, topic), output, files_per_fetch
        ),
        interval,
        once,
    )


def resend(
    spark, folder, broker, topic=TOPIC, prefix=PREFIX, region=None, anonymous=False
):
    """Republish attempts in the matcher's files that are missing from the topic, once per missing occurrence."""
    bucket = open_bucket(spark, folder, prefix, region, anonymous)
    ingest.resend_missing(spark, bucket, open_topic(spark, broker, topic))


def repair(
    spark,
    folder,
    broker,
    zones,
    output,
    topic=TOPIC,
    prefix=PREFIX,
    region=None,
    anonymous=False,
):
    """Resend attempts missing from the topic and catch up the stopped aggregation at <output>."""
    bucket = open_bucket(spark, folder, prefix, region, anonymous)
    rates = repairs.repair(
        spark, bucket, open_topic(spark, broker, topic), _index(spark, zones), output
    )
    rates.groupBy("side").sum("n_restored").show()


def aggregate(
    spark,
    broker,
    zones,
    output,
    topic=TOPIC,
    batch_seconds=BATCH_SECONDS,
    per_batch=False,
    fail_on_bad_line=False,
    rates_format="parquet",
    rates_options=None,
    once=False,
):
    """Aggregate the topic into rates by side, zone and tick, and write them to the rate store at <output>/rates."""
    job_args = (
        open_topic(spark, broker, topic),
        _index(spark, zones),
        output,
        fail_on_bad_line,
    )
    rates = RateStore(spark, f"{output}/rates", rates_format, rates_options)
    _run_stream_job(
        (
            BatchRates(*job_args, batch_seconds)
            if per_batch
            else RunningRates(*job_args, rates)
        ),
        batch_seconds,
        once,
    )


def square_rates(
    spark,
    folder,
    output,
    period=PERIOD_SECONDS,
    prefix=PREFIX,
    files_per_fetch=FILES_PER_FETCH,
    interval=PERIOD_SECONDS,
    once=False,
):
    """Maintain request and driver match rates by square grid cell and period, reading directly from the files."""
    bucket = open_bucket(spark, folder, prefix)
    _run_stream_job(
        SquareRates(spark, bucket, output, period, files_per_fetch=files_per_fetch),
        interval,
        once,
    )


def final_rates(
    spark, data_dir, output, complete_until=None, disorder=None, interval=60, once=False
):
    """Publish each period's final rates exactly once, when its input is known to be complete."""
    tables = Inputs(spark, data_dir)
    job = FinalPeriodRates(
        tables.stream("attempts"), tables.zones(), output, disorder=disorder
    )
    if complete_until is None:
        _run_stream_job(job, interval, once)
    else:
        job.complete_until(complete_until)


def watch(spark, view, data_dir, output, interval=60, once=False, close=False):
    """Update a streaming view as files are added to the input tables."""
    job = STREAMING_VIEWS[view](Inputs(spark, data_dir), output)
    _run_stream_job(job, interval, once or close)
    if close:
        job.close()


def reply(
    spark,
    calls,
    broker,
    zones,
    output,
    topic=TOPIC,
    batch_seconds=BATCH_SECONDS,
    once=False,
):
    """Aggregate the topic and answer a stream of lookup calls using the rates stored at the time of each call."""
    calls_df = stream_table(spark, "lookup_calls", calls)
    source_topic = open_topic(spark, broker, topic)
    _run_stream_job(
        LookupReplies(
            calls_df, source_topic, _index(spark, zones), output, batch_seconds
        ),
        batch_seconds,
        once,
    )


def lookup(
    spark,
    rates,
    side,
    longitude,
    latitude,
    as_of,
    p=3,
    alpha=0.1,
    rates_format="parquet",
    rates_options=None,
):
    """Print the smoothed rate for a given location and time."""
    source = _open_rates(spark, rates, rates_format, rates_options)
    lookup_fn = (
        answers.look_up_stored if isinstance(source, RateStore) else history.look_up
    )
    print(
        json.dumps(
            lookup_fn(source, side, longitude, latitude, as_of, p, alpha)
            .first()
            .asDict()
        )
    )


def answer(spark, calls, rates, output, rates_format="parquet", rates_options=None):
    """Answer a log of lookup calls, writing JSON Lines to <output>/replies and <output>/refused."""
    source = _open_rates(spark, rates, rates_format, rates_options)
    answer_fn = (
        answers.answer_from_store
        if isinstance(source, RateStore)
        else answers.answer_from_history
    )
    answer_fn(read_table(spark, "lookup_calls", calls), source, output)


def end_to_end(spark, folder, zones, calls, output, prefix=PREFIX):
    """Run the full pipeline: publish the matcher's files, aggregate them and answer a log of lookup calls."""
    calls_df = read_table(spark, "lookup_calls", calls)
    answers.run_end_to_end(
        calls_df, open_bucket(spark, folder, prefix), _index(spark, zones), output
    )


def strict_load(spark, folder, output, prefix=PREFIX, fail_on_bad_line=False):
    """Load files that contain only valid attempts, and quarantine any file with an invalid line."""
    bucket = open_bucket(spark, folder, prefix)
    files_df = read_files(list_files(spark, bucket), bucket)
    ingest.load_files_strict(files_df, output, fail_on_bad_line).filter(
        "n_bad > 0"
    ).show(truncate=False)


def load_zones(spark, zone_file, output):
    """Validate a zone file and write its valid lines to the zones table at <output>/zones."""
    ingest.load_zone_lines(ingest.read_zone_lines(spark, zone_file), output).groupBy(
        "status"
    ).count().show()


def backfill(
    spark,
    attempts,
    zones,
    rates,
    first_day=None,
    last_day=None,
    rates_format="parquet",
    rates_options=None,
):
    """Backfill the rate store from archived attempts for a date range (all dates by default)."""
    archived_df = filter_valid_attempts(read_table(spark, "attempts", attempts))
    target = RateStore(spark, rates, rates_format, rates_options)
    store.backfill(archived_df, _index(spark, zones), target, first_day, last_day)


def merge(
    spark, attempts, zones, rates, load_id, rates_format="parquet", rates_options=None
):
    """Merge late-arriving attempts into the rate store."""
    late_df = filter_valid_attempts(read_table(spark, "attempts", attempts))
    target = RateStore(spark, rates, rates_format, rates_options)
    store.merge_attempts(late_df, _index(spark, zones), target, load_id).groupBy(
        "outcome"
    ).count().show()


def export(
    spark,
    rates,
    output,
    rates_format="parquet",
    rates_options=None,
    output_format="json",
    output_options=None,
):
    """Export a rate store as documents with GeoJSON polygons, in one collection per side."""
    source = _open_rates(spark, rates, rates_format, rates_options)
    if not isinstance(source, RateStore):
        raise ValueError(f"{rates} holds documents already; migrate moves those")
    store.export_documents(
        source, DocumentStore(spark, output, output_format, output_options or {})
    )


def migrate(
    spark,
    rates,
    output,
    rates_format="parquet",
    rates_options=None,
    rates_collections=COLLECTIONS,
    output_format="json",
    output_options=None,
    output_collections=COLLECTIONS,
):
    """Copy rate documents to collections in another location or format, and verify them against the source."""
    source_df = _open_documents(
        DocumentStore(
            spark, rates, rates_format, rates_options or {}, rates_collections
        )
    )
    store.migrate(
        source_df,
        DocumentStore(
            spark, output, output_format, output_options or {}, output_collections
        ),
    )


def import_history(spark, documents, output, rates_format="json", rates_options=None):
    """Import exported documents into a rate history table."""
    store.import_documents(
        DocumentStore(spark, documents, rates_format, rates_options or {}), output
    )


def archive(spark, rates, output, archive_table, cutoff, depth=10):
    """Archive old rate documents, and write those that recent lookups may still need to <output>."""
    documents = read_table(spark, "rate_history", rates)
    store.archive_history(documents, output, archive_table, cutoff, depth).groupBy(
        "tier"
    ).count().show()


def compact(spark, rates, output):
    """Rewrite a rate history table, removing duplicates introduced by replays."""
    store.compact_history(read_table(spark, "rate_history", rates), output)


def query(spark, name, data_dir, output=None):
    """Run a named query, and show its first rows or write the full result as Parquet."""
    result_df = get_named_queries()[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)


COMMANDS = (
    publish,
    follow,
    resend,
    repair,
    aggregate,
    square_rates,
    final_rates,
    watch,
    reply,
    lookup,
    answer,
    end_to_end,
    strict_load,
    load_zones,
    backfill,
    merge,
    export,
    migrate,
    import_history,
    archive,
    compact,
    query,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Required parameters become positional arguments, and the rest become options."""
    parser = argparse.ArgumentParser(
        "ridegauge", description="Ride-marketplace match rates on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.formatter_class = argparse.ArgumentDefaultsHelpFormatter
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(name, **_OPTIONS[name])
            else:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    default=parameter.default,
                    **_OPTIONS[name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    options.pop("command")(
        SparkSession.getActiveSession() or build_session(), **options
    )


def _open_rates(
    spark: SparkSession, location: str, file_format: str, options: dict | None
) -> RateStore | DataFrame:
    """Open the rate store at `location`, falling back to rate documents in collections or a single table."""
    if not Folder(spark, location).exists():
        raise FileNotFoundError(f"there is no rate store at {location}")
    if (rates := RateStore(spark, location, file_format, options)).shapes.load_ids():
        return rates
    return _open_documents(DocumentStore(spark, location, file_format, options or {}))


def _open_documents(source: DocumentStore) -> DataFrame:
    return (
        source.read()
        if any(map(source.has, SIDES))
        else read_table(source.spark, "rate_history", source.location)
    )


def _zones(spark: SparkSession, location: str) -> DataFrame:
    if location.endswith((".psv", ".csv", ".txt")):
        return parse_draft_zones(ingest.read_zone_lines(spark, location))
    return read_table(spark, "zones", location)


def _index(spark: SparkSession, location: str) -> ShapeIndex:
    return index_zones(_zones(spark, location))


def _run_stream_job(job: StreamJob, interval: int, once: bool) -> None:
    if once:
        job.catch_up()
    else:
        job.start(interval)
        job.spark.streams.awaitAnyTermination()
