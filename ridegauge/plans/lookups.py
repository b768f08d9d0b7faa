"""Single-point and batch lookups of smoothed rates."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ridegauge.jobs.answers import answer_from_history
from ridegauge.operators import history, lookups
from ridegauge.operators.calls import decode_calls
from ridegauge.plans.inputs import Inputs
from ridegauge.sources.scratch import create_scratch_folder

# Default location, as-of time and smoothing parameters for single-lookup queries.
LONGITUDE = 0.041
LATITUDE = -37.977
AS_OF = 1745024400
P = 3
ALPHA = 0.1


class LookupParams(NamedTuple):
    """Parameters of a single lookup: location, as-of time, number of rates `p` and smoothing factor `alpha`."""

    longitude: float = LONGITUDE
    latitude: float = LATITUDE
    as_of: int = AS_OF
    p: int = P
    alpha: float = ALPHA


def rates_as_of(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Return the stored rates computed at or before `as_of`."""
    return history.as_of(_read_history(spark, data_dir), as_of).select(
        *history.DOCUMENT_COLUMNS
    )


def rates_at_point(
    spark: SparkSession,
    data_dir: str,
    longitude: float = LONGITUDE,
    latitude: float = LATITUDE,
    as_of: int = AS_OF,
) -> DataFrame:
    """Return the stored rates up to `as_of` whose polygon covers the given point, for both sides."""
    return history.filter_covering_point(
        history.as_of(_read_history(spark, data_dir), as_of), longitude, latitude
    )


def latest_rates(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF, p: int = P
) -> DataFrame:
    """Return the latest `p` stored rates per side and zone as of the given time."""
    latest = history.get_latest_per_key(
        rates_as_of(spark, data_dir, as_of), history.SERIES_KEYS, p
    )
    return latest.select(
        *history.SERIES_KEYS, "recency", "doc_id", "computed_at", "rate"
    )


def smoothed_request_rate(
    spark: SparkSession, data_dir: str, lookup: LookupParams = LookupParams()
) -> DataFrame:
    """Look up the smoothed request rate for a single location and time."""
    return history.look_up(_read_history(spark, data_dir), "request", *lookup)


def smoothed_driver_rate(
    spark: SparkSession, data_dir: str, lookup: LookupParams = LookupParams()
) -> DataFrame:
    """Look up the smoothed driver rate for a single location and time."""
    return history.look_up(_read_history(spark, data_dir), "driver", *lookup)


def smoothed_heatmap(
    spark: SparkSession,
    data_dir: str,
    as_of: int = AS_OF,
    p: int = P,
    alpha: float = ALPHA,
) -> DataFrame:
    """Build a heatmap of smoothed rates per side and grid cell as of the given time."""
    return history.build_smoothed_heatmap(
        history.as_of(_read_history(spark, data_dir), as_of), p, alpha
    )


def smoothed_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed rate for every probe with a non-null point."""
    return _build_timeline(spark, data_dir).scores().drop("side")


def probe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rates and weights that contribute to each probe's smoothed rate."""
    used_rates = _build_timeline(spark, data_dir).used_rates()
    return used_rates.select(
        "probe_id", "recency", "doc_id", "zone_name", "computed_at", "rate", "weight"
    )


def lookup_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket probes by the age of their latest rate, per side."""
    return lookups.compute_staleness(
        _read_probes(spark, data_dir), _read_history(spark, data_dir)
    )


def replay_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of replay duplicates by comparing each probe's result on raw and compacted history."""
    return lookups.compute_replay_distortion(
        _read_probes(spark, data_dir), _read_history(spark, data_dir)
    )


def smoothed_both_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each probe's smoothed request and driver rates from the five-minute rates of its grid cell."""
    return lookups.smooth_both_sides_by_square(
        _read_probes(spark, data_dir), Inputs(spark, data_dir).points()
    )


def decode_lookup_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw JSON lookup calls into typed probes, tagging invalid calls with an error reason."""
    return decode_calls(Inputs(spark, data_dir).table("lookup_calls"))


def answer_lookup_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a status code for every raw lookup call, plus the smoothed rate for valid calls."""
    calls = Inputs(spark, data_dir).table("lookup_calls")
    return answer_from_history(
        calls, _read_history(spark, data_dir), create_scratch_folder(spark, "answers")
    )


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("rate_history")


def _read_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.flatten_probes(Inputs(spark, data_dir).table("probes"))


def _build_timeline(spark: SparkSession, data_dir: str) -> lookups.Timeline:
    return lookups.build_history_timeline(
        _read_probes(spark, data_dir), _read_history(spark, data_dir)
    )
