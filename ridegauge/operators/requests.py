"""Request outcomes, wait times and pickup distances.

Distributions are aggregated into histograms before any window runs, so windows operate on distinct wait
times or distances rather than individual requests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.functions.clock import night, utc_hour
from ridegauge.functions.sphere import pickup_metres
from ridegauge.operators.attempts import (
    POINT_COLUMNS,
    RUN_KEYS,
    earliest_point,
    latest_point,
    request_points,
)
from ridegauge.operators.rates import compute_attempt_rates, merge_rates
from ridegauge.operators.spatial import ShapeIndex


def compute_request_spans(attempts: DataFrame) -> DataFrame:
    """Return each request's `first_at`, `last_at` and `matched_at` times and `first_place` and `last_place` points."""
    # Taking the minimum of a struct requires a sort, so a hash aggregate first reduces each tick's attempts to one row.
    ticks = request_points(attempts).groupBy(
        "request_id", "computed_at", *POINT_COLUMNS
    )
    return (
        ticks.agg(F.max("is_match").alias("is_match"))
        .groupBy("request_id")
        .agg(
            F.min("computed_at").alias("first_at"),
            F.max("computed_at").alias("last_at"),
            first_match_time(),
            earliest_point().alias("first_place"),
            latest_point().alias("last_place"),
        )
    )


def first_match_time() -> Column:
    """Return an aggregate expression for `matched_at`, the tick of the earliest matched attempt."""
    return F.min(F.when(F.col("is_match"), F.col("computed_at"))).alias("matched_at")


def outcomes(attempts: DataFrame) -> DataFrame:
    """Return one row per request with its attempt time range, tick and driver counts, matched driver and wait time."""
    by_tick = ["request_id", "tick"]
    by_driver = ["request_id", "driver_id"]
    partial_aggregates = (
        attempts.withColumn("tick", F.col("computed_at"))
        .groupingSets([by_tick, by_driver], "request_id", "tick", "driver_id")
        .agg(first_match_time())
    )
    is_matched_driver = F.col("driver_id").isNotNull() & F.col("matched_at").isNotNull()
    match = F.when(is_matched_driver, F.struct("matched_at", "driver_id"))
    return (
        partial_aggregates.groupBy("request_id")
        .agg(
            F.min("tick").alias("first_at"),
            F.max("tick").alias("last_at"),
            F.count("tick").alias("n_ticks"),
            F.count("driver_id").alias("n_drivers"),
            F.min(match).alias("match"),
        )
        .select(
            "*",
            "match.*",
            F.try_subtract("match.matched_at", "first_at").alias("wait_seconds"),
        )
        .drop("match")
    )


def compute_wait_percentiles(
    attempts: DataFrame, zones: ShapeIndex, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of the wait for a match, by the zone and night in which a request first appeared."""
    wait = F.try_subtract("matched_at", "first_at").alias("wait")
    requests = compute_request_spans(attempts).select(
        "first_place.*", night("first_at"), wait
    )
    histogram = (
        zones.locate(requests)
        .groupBy("zone_name", "night", "wait")
        .agg(F.count("*").alias("n"), F.count("wait").alias("n_waits"))
    )
    window = Window.partitionBy("zone_name", "night")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("n_waits").over(window.orderBy("wait")),
            "of": F.sum("n_waits").over(window),
        }
    )
    return cumulative.groupBy("zone_name", "night").agg(
        F.sum("n").alias("n_requests"),
        F.sum("n_waits").alias("n_matched"),
        *[
            F.min(F.when(100 * F.col("up_to") >= p * F.col("of"), F.col("wait"))).alias(
                f"p{p}"
            )
            for p in percentiles
        ],
    )


def compute_survival_curve(attempts: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier probability of remaining unmatched after each wait time, by request start hour."""
    wait = F.try_subtract(F.coalesce("matched_at", "last_at"), "first_at").alias(
        "wait_seconds"
    )
    histogram = (
        compute_request_spans(attempts)
        .groupBy(utc_hour("first_at"), wait)
        .agg(
            F.count("matched_at").alias("n_matched"),
            F.count_if(F.col("matched_at").isNull()).alias("n_given_up"),
        )
    )
    hour_window = Window.partitionBy("utc_hour")
    n_waiting = F.sum(F.col("n_matched") + F.col("n_given_up")).over(
        hour_window.orderBy(F.desc("wait_seconds"))
    )
    survival_probability = F.product(1 - F.col("n_matched") / F.col("n_waiting")).over(
        hour_window.orderBy("wait_seconds")
    )
    at_risk = histogram.select(
        "utc_hour",
        "wait_seconds",
        n_waiting.alias("n_waiting"),
        "n_matched",
        "n_given_up",
    )
    return at_risk.withColumn("still_unmatched", survival_probability)


def compute_distance_profile(
    attempts: DataFrame, band_metres: int = 250, last_band_start: int = 5000
) -> DataFrame:
    """Compute attempt rates by pickup distance band and by whether the driver was the request's nearest in that run."""
    distances = compute_attempt_rates(
        attempts, *RUN_KEYS, "request_id", F.floor(pickup_metres()).alias("metres")
    )
    metres = F.col("metres")
    ranked = distances.withColumn(
        "is_nearest",
        metres == F.min(metres).over(Window.partitionBy(*RUN_KEYS, "request_id")),
    )
    band_start = F.least(metres - metres % band_metres, F.lit(last_band_start)).alias(
        "band_start"
    )
    return merge_rates(ranked, band_start, "is_nearest")


def find_unserved_requests(attempts: DataFrame, first_or_last: str) -> DataFrame:
    """Return requests that never matched, with the `computed_at` and point of their "first" or "last" attempt."""
    unserved = compute_request_spans(attempts).filter(F.col("matched_at").isNull())
    return unserved.select(
        "request_id",
        F.col(f"{first_or_last}_at").alias("computed_at"),
        f"{first_or_last}_place.*",
    )
