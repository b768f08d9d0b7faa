"""Predict match probability, request failure risk and next-period zone rates for the latest night."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ridegauge.functions.clock import (
    SECONDS_PER_HOUR,
    PERIOD_SECONDS,
    night,
    period_start,
)
from ridegauge.functions.sphere import pickup_metres
from ridegauge.models.holdout import (
    quantize,
    latest_night,
    predict_night,
    time_of_day_features,
)
from ridegauge.operators.attempts import RUN_KEYS, SIDES
from ridegauge.operators.joins import join_aggregate
from ridegauge.operators.ranges import repartition_by_range
from ridegauge.operators.rates import compute_entity_rates, merge_rates
from ridegauge.operators.requests import first_match_time
from ridegauge.sources.scratch import materialize, materialize_with_metrics

# A matching run with more attempts than this is treated as skewed and split across tasks.
CROWDED_RUN = 1 << 18

# Cap distances at this value so that a bad GPS fix has no more influence than a distant driver.
_FAR_KM = 8.0
_PAIR = (*RUN_KEYS, "request_id", "driver_id")


def match_probability(attempts: DataFrame) -> DataFrame:
    """Predict the match `probability` of each attempted pair on the latest night, from distance and competition."""
    holdout_night = latest_night(attempts.select(night()))
    # Ids are several times larger than the other columns, and are only needed downstream for the holdout night.
    ids = F.when(F.col("night") == holdout_night, F.struct(*_PAIR)).alias("ids")
    examples = _build_pair_features(attempts, SIDES).select("*", ids).drop(*_PAIR)

    km = F.col("km")
    nearest_driver_gap = km - F.col("request_km")
    nearest_request_gap = km - F.col("driver_km")
    features = {
        "distance": quantize(km, 0.25),
        "is_nearest_driver": nearest_driver_gap == 0,
        "is_nearest_request": nearest_request_gap == 0,
        "is_mutual": (nearest_driver_gap == 0) & (nearest_request_gap == 0),
        "behind_nearest_driver": quantize(F.sqrt(nearest_driver_gap), 0.5),
        "behind_nearest_request": quantize(F.sqrt(nearest_request_gap), 0.5),
        "drivers_tried": quantize(F.log("request_options"), 0.5),
        "requests_tried": quantize(F.log("driver_options"), 0.5),
    }
    scored = predict_night(
        materialize(examples), holdout_night, features, F.col("is_match"), "probability"
    )
    return scored.select("ids.*", "is_match", "probability")


def request_failure(attempts: DataFrame) -> DataFrame:
    """Predict the `risk` that each request on the latest night goes unserved, from its first-tick candidate drivers."""
    candidate_aggs = {
        "km": F.min("km"),
        "drivers": F.count("*"),
        "nearby_supply": F.sum(F.exp(-F.col("km"))),
        "requests": F.max("driver_options"),
        "is_nearest_to_someone": F.max(F.col("km") == F.col("driver_km")),
    }
    # Aggregate every tick in the partition where its pairs are built. Filtering to the first tick would reshuffle them.
    ticks = (
        _build_pair_features(attempts, ["driver"])
        .groupBy("request_id", "computed_at")
        .agg(
            F.max("is_match").alias("is_match"),
            *[value.alias(name) for name, value in candidate_aggs.items()],
        )
    )
    first_tick_aggs = [
        F.min_by(name, "computed_at").alias(name) for name in candidate_aggs
    ]
    requests = ticks.groupBy("request_id").agg(
        F.min("computed_at").alias("first_at"), first_match_time(), *first_tick_aggs
    )
    examples = materialize(requests.select("*", night("first_at")))
    features = {
        "distance": quantize(F.col("km"), 0.25),
        "log_distance": quantize(F.log1p(4 * F.col("km")), 0.25),
        "drivers": quantize(F.log("drivers"), 0.25),
        "requests": quantize(F.log("requests"), 0.25),
        "is_nearest_to_someone": F.col("is_nearest_to_someone"),
        "nearby_supply": quantize(F.log("nearby_supply"), 0.25),
    }
    # An id can reappear on a later night. Label each request by its own night to avoid leaking the holdout night.
    failed = ~night("matched_at").eqNullSafe(F.col("night"))
    scored = predict_night(examples, latest_night(examples), features, failed, "risk")
    return scored.select(
        "request_id", "first_at", F.col("matched_at").isNull().alias("unserved"), "risk"
    )


def rate_forecast(zoned_requests: DataFrame, period: int = PERIOD_SECONDS) -> DataFrame:
    """Return a `forecast` of each zone's request rate per period of the latest night, using only earlier periods.

    A single period has few requests, so its rate is mostly noise. The features therefore use pooled counts:
    the zone's full history, its last 60 and 15 minutes, and recent citywide totals. Requests with a null
    `zone_name` are only used to determine the latest night.
    """
    rates = materialize(
        compute_entity_rates(zoned_requests, "zone_name", night(), period_start(period))
    )
    holdout_night = latest_night(rates)
    rates = rates.filter("zone_name IS NOT NULL")
    zone_window = Window.partitionBy("zone_name").orderBy("period_start")
    night_window = Window.partitionBy("night").orderBy("period_start")
    city_rates = merge_rates(rates, "night", "period_start").select(
        "period_start",
        _pooled(
            night_window.rangeBetween(-SECONDS_PER_HOUR // 2, -1), F.lit(0.5)
        ).alias("city_rate"),
    )
    baseline_rate = _pooled(
        zone_window.rowsBetween(Window.unboundedPreceding, -1), F.col("city_rate")
    )
    examples = rates.join(city_rates, "period_start").withColumns(
        {
            "previous_rate": F.lag("rate").over(zone_window),
            "usual": baseline_rate,
            "last_hour": _pooled(
                zone_window.rangeBetween(-SECONDS_PER_HOUR, -1), baseline_rate
            ),
            "last_quarter": _pooled(
                zone_window.rangeBetween(-SECONDS_PER_HOUR // 4, -1), baseline_rate
            ),
        }
    )
    features = {
        name: F.col(name)
        for name in ("city_rate", "usual", "last_hour", "last_quarter")
    }
    features |= time_of_day_features("period_start")
    examples = materialize(examples.filter("previous_rate IS NOT NULL"))
    scored = predict_night(examples, holdout_night, features, F.col("rate"), "forecast")
    return scored.select(
        "zone_name", "period_start", "rate", "previous_rate", "forecast"
    )


def _build_pair_features(attempts: DataFrame, sides: Sequence[str]) -> DataFrame:
    """Return each run's distinct pairs with their distance and per-run candidate statistics for each of `sides`.

    All features are computed within a run, so a single shuffle by run is enough. Skewed runs, which would cause
    straggler tasks, get the same columns through joins.
    """
    run_key = F.xxhash64(*RUN_KEYS).alias("run_key")
    run_sizes, metrics = materialize_with_metrics(
        attempts.groupBy(run_key).agg(F.count("*").alias("n")),
        n_ordinary_rows=f"coalesce(sum(if(n > {CROWDED_RUN}, 0, n)), 0)",
        n_crowded_runs=f"count_if(n > {CROWDED_RUN})",
    )
    attempt_distances = attempts.select(
        *_PAIR, "is_match", pickup_metres().alias("metres")
    )
    if not metrics.n_crowded_runs:
        return _pair_features_by_run(attempt_distances, sides, metrics.n_ordinary_rows)
    skewed_runs = F.broadcast(run_sizes.filter(F.col("n") > CROWDED_RUN))
    regular, skewed = (
        attempt_distances.select("*", run_key)
        .join(skewed_runs, "run_key", how)
        .drop("run_key")
        for how in ("anti", "semi")
    )
    return _pair_features_by_run(regular, sides, metrics.n_ordinary_rows).unionByName(
        _pair_features_by_joins(skewed, sides)
    )


def _pair_features_by_run(
    attempts: DataFrame, sides: Sequence[str], n_rows: int
) -> DataFrame:
    pairs = _distinct_pairs(
        repartition_by_range(attempts, ["computed_at", "matching_id"], n_rows)
    )
    for side in sides:
        entity_window = Window.partitionBy(*RUN_KEYS, f"{side}_id")
        pairs = pairs.withColumns(
            {name: value.over(entity_window) for name, value in _options(side).items()}
        )
    return pairs


def _pair_features_by_joins(attempts: DataFrame, sides: Sequence[str]) -> DataFrame:
    join_keys = {f"{side}_key": F.xxhash64(*RUN_KEYS, f"{side}_id") for side in sides}
    joined = pairs = materialize(_distinct_pairs(attempts).withColumns(join_keys))
    for side, key in zip(sides, join_keys):
        candidate_stats = pairs.groupBy(key).agg(
            *[value.alias(name) for name, value in _options(side).items()]
        )
        joined = join_aggregate(joined, candidate_stats, [key]).drop(key)
    return joined


def _distinct_pairs(attempts: DataFrame) -> DataFrame:
    km = F.least(F.min("metres") / 1000, F.lit(_FAR_KM)).alias("km")
    return (
        attempts.groupBy(*_PAIR)
        .agg(F.max("is_match").alias("is_match"), km)
        .select("*", night())
    )


def _options(side: str) -> dict[str, Column]:
    """Return aggregate expressions for an entity's candidate count and nearest-candidate distance within a run."""
    return {f"{side}_options": F.count("*"), f"{side}_km": F.min("km")}


def _pooled(window: WindowSpec, prior: Column, prior_requests: int = 10) -> Column:
    """Return the pooled rate over a window of periods, shrunk towards `prior` when the window has few requests."""
    matched, total = (
        F.coalesce(F.sum(name).over(window), F.lit(0)) for name in ("matched", "total")
    )
    return (matched + prior_requests * prior) / (total + prior_requests)
