"""Batch jobs that compute responses to logged lookup calls."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.functions import geometry
from ridegauge.functions.clock import SECONDS_PER_DAY
from ridegauge.jobs.ingest import publish_files
from ridegauge.jobs.store import backfill
from ridegauge.operators import history, lookups
from ridegauge.operators.calls import decode_calls
from ridegauge.operators.lines import decode_lines, invalid_lines, filter_valid_lines
from ridegauge.operators.spatial import ShapeIndex
from ridegauge.operators.zones import parse_zone_polygons
from ridegauge.sources.landing import Bucket
from ridegauge.sources.outputs import write_new
from ridegauge.sources.rate_store import RateStore
from ridegauge.sources.scratch import materialize, release
from ridegauge.sources.topic import FolderTopic

# HTTP status for successful calls, and the status and error message for each validation failure.
HTTP_OK = 200
ERROR_RESPONSES = {
    "bad_route": (404, "the route must be 'request' or 'driver'"),
    "bad_body": (400, "the body is not a well-formed lookup"),
    "no_point": (500, "the lookup has no point"),
}


def answer_from_history(
    calls: DataFrame, history: DataFrame, location: str
) -> DataFrame:
    """Answer lookup calls using stored rate documents.

    Writes one JSON line per call under `location`: successful calls to `replies` and rejected calls to
    `refused`. Returns `call_id`, `status`, `n_rates` and `result` for all calls, read back from the output.
    """
    return _answer(
        calls, lambda probes: lookups.build_history_timeline(probes, history), location
    )


def answer_from_store(calls: DataFrame, store: RateStore, location: str) -> DataFrame:
    """Answer lookup calls using a rate store. See `answer_from_history` for the output format."""
    return _answer(
        calls,
        lambda probes: lookups.build_store_timeline(
            probes, store.read(), store.shapes.read()
        ),
        location,
    )


def run_end_to_end(
    calls: DataFrame, bucket: Bucket, zone_index: ShapeIndex, location: str
) -> DataFrame:
    """Run the full pipeline: publish the matcher's files to a topic, aggregate rates and answer lookup calls.

    Writes `topic`, `invalid_lines` and `rates` under `location`, plus the outputs of `answer_from_history`.
    """
    spark = calls.sparkSession
    topic = FolderTopic(spark, f"{location}/topic")
    store = RateStore(spark, f"{location}/rates")
    publish_files(spark, bucket, topic, run_id="files")
    invalid_payload = F.when(F.col("reason").isNotNull(), F.col("payload"))
    decoded_df = materialize(
        decode_lines(topic.read(), "payload").withColumn("payload", invalid_payload)
    )
    write_new(invalid_lines(decoded_df), f"{location}/invalid_lines")
    backfill(filter_valid_lines(decoded_df), zone_index, store)
    release(decoded_df)
    return answer_from_store(calls, store, location)


def look_up_stored(
    store: RateStore,
    side: str,
    longitude: float,
    latitude: float,
    time: int,
    p: int,
    alpha: float,
) -> DataFrame:
    """Run a single lookup against a rate store, returning one row with `n_rates` and the smoothed `result`.

    The point is resolved to zones first. Their rates are then read over an expanding lookback window (1, 4,
    16 days and so on) until enough are found, so the cost does not depend on the length of the history.
    """
    x, y = F.lit(longitude), F.lit(latitude)
    in_bbox = x.between(F.col("xmin"), F.col("xmax")) & y.between(
        F.col("ymin"), F.col("ymax")
    )
    zones_df = parse_zone_polygons(store.shapes.read().filter(in_bbox)).filter(
        geometry.covers("rings", longitude, latitude)
    )
    zone_filter = F.lit(False)
    for zoning, zone_name in (
        zones_df.select("zoning", "zone_name").distinct().collect()
    ):
        zone_filter |= (F.col("zoning") == zoning) & (F.col("zone_name") == zone_name)

    def filter_rates(df: DataFrame) -> DataFrame:
        return (
            history.as_of(history.filter_by_side(df, side), time)
            .filter(zone_filter)
            .withColumnRenamed("zoning", "doc_id")
        )

    days = [day for day in store.days(side) if day <= time // SECONDS_PER_DAY]
    lookback_days = 1
    while p and lookback_days < len(days):
        first, last = days[-lookback_days], days[-1]
        date_filter = F.col("rate_day").between(
            F.date_from_unix_date(F.lit(first)), F.date_from_unix_date(F.lit(last))
        )
        recent_df = store.read(range(first, last + 1)).filter(
            date_filter | F.col("rate_day").isNull()
        )
        rates_df = filter_rates(recent_df).filter(
            F.col("computed_at") >= first * SECONDS_PER_DAY
        )
        if rates_df.count() >= abs(p):
            return history.smooth_latest_rates(rates_df, p, alpha)
        lookback_days *= 4
    return history.smooth_latest_rates(
        filter_rates(store.read(range(-(2**31), time // SECONDS_PER_DAY + 1))), p, alpha
    )


def _answer(
    calls: DataFrame,
    build_timeline: Callable[[DataFrame], lookups.Timeline],
    location: str,
) -> DataFrame:
    decoded_df = materialize(decode_calls(calls))
    scores_df = build_timeline(
        decoded_df.filter(F.col("problem").isNull()).withColumnRenamed(
            "call_id", "probe_id"
        )
    ).scores()
    responses_df = scores_df.select(
        F.col("probe_id").alias("call_id"),
        F.lit(HTTP_OK).alias("status"),
        "n_rates",
        "result",
    )
    errors_df = decoded_df.filter(F.col("problem").isNotNull()).select(
        "call_id", _error_response().alias("refusal")
    )
    answered_df = write_new(responses_df, f"{location}/replies", "json")
    rejected_df = write_new(
        errors_df.select("call_id", "refusal.*"), f"{location}/refused", "json"
    )
    return answered_df.unionByName(rejected_df.drop("error"), allowMissingColumns=True)


def _error_response() -> Column:
    cases = [
        F.when(
            F.col("problem") == error_code,
            F.struct(F.lit(status).alias("status"), F.lit(message).alias("error")),
        )
        for error_code, (status, message) in ERROR_RESPONSES.items()
    ]
    return F.coalesce(*cases)
