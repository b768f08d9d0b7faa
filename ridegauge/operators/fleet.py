"""Driver analytics: movement, retention and the distribution of rides across drivers.

A shared fleet login can heavily skew attempts towards one `driver_id`, so no step here requires all of
an id's attempts in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.functions.clock import SECONDS_PER_HOUR, floor_to_interval, night
from ridegauge.functions.grids import CELL_COLUMNS, MAP_ZOOM, square_cell
from ridegauge.functions.sphere import haversine_metres
from ridegauge.operators.attempts import POINT_COLUMNS, driver_points
from ridegauge.operators.ordering import (
    number_rows,
    with_bounded_window_columns,
    with_previous_row,
)
from ridegauge.operators.random_walk import compute_stationary_distribution
from ridegauge.operators.spatial import ShapeIndex
from ridegauge.sources.scratch import materialize

MAX_MOVE_SECONDS = 1800
SESSION_GAP = 300


def sightings(attempts: DataFrame) -> DataFrame:
    """Deduplicate to one point per `driver_id` and tick, keeping the lowest longitude, then latitude."""
    positions = (
        driver_points(attempts)
        .select("driver_id", "computed_at", *POINT_COLUMNS)
        .distinct()
    )
    deduplicated = positions.groupBy("driver_id", "computed_at").agg(
        F.min(F.struct(*POINT_COLUMNS)).alias("point")
    )
    return deduplicated.select("driver_id", "computed_at", "point.*")


def moves(locations: DataFrame, max_seconds: int = MAX_MOVE_SECONDS) -> DataFrame:
    """Return the `origin`, `destination` and `seconds` of each change in `place` between consecutive sightings."""
    transitions = with_previous_row(
        locations,
        ["driver_id"],
        ["computed_at", "place"],
        floor_to_interval("computed_at", SECONDS_PER_HOUR),
    ).select(
        "driver_id",
        F.col("previous.place").alias("origin"),
        F.col("place").alias("destination"),
        F.try_subtract("computed_at", "previous.computed_at").alias("seconds"),
    )
    return transitions.filter(
        (F.col("seconds") <= max_seconds)
        & ~F.col("origin").eqNullSafe(F.col("destination"))
    )


def zone_flows(
    attempts: DataFrame, zones: ShapeIndex, max_seconds: int = MAX_MOVE_SECONDS
) -> DataFrame:
    """Aggregate moves by zone pair. Each sighting is assigned the first covering zone by name, or null if none."""
    located = zones.locate(sightings(attempts), keep_uncovered=True)
    driver_zones = located.groupBy("driver_id", "computed_at").agg(
        F.min("zone_name").alias("place")
    )
    return (
        moves(driver_zones, max_seconds)
        .groupBy(
            F.col("origin").alias("from_zone"), F.col("destination").alias("to_zone")
        )
        .agg(
            F.count("*").alias("n_moves"),
            F.count_distinct("driver_id").alias("n_drivers"),
            F.avg("seconds").alias("mean_seconds"),
        )
    )


def steady_state(
    attempts: DataFrame, zoom: int = MAP_ZOOM, max_seconds: int = MAX_MOVE_SECONDS
) -> DataFrame:
    """Return each grid cell's outbound and inbound moves and its `share` of drivers in the stationary distribution."""
    driver_cells = sightings(attempts).select(
        "driver_id", "computed_at", F.struct(*square_cell(zoom)).alias("place")
    )
    flows = materialize(
        moves(driver_cells, max_seconds)
        .groupBy("origin", "destination")
        .agg(F.count("*").alias("weight"))
    )
    endpoints = flows.selectExpr(
        "stack(2, origin, weight, 0L, destination, 0L, weight) AS (place, outward, inward)"
    )
    cell_totals = endpoints.groupBy("place").agg(
        F.sum("outward").alias("moves_out"), F.sum("inward").alias("moves_in")
    )
    shares = compute_stationary_distribution(
        flows.selectExpr("string(origin)", "string(destination)", "weight")
    )
    return cell_totals.join(
        shares, F.col("place").cast("string") == F.col("node")
    ).select(
        *[f"place.{axis}" for axis in CELL_COLUMNS], "moves_out", "moves_in", "share"
    )


def position_jumps(
    attempts: DataFrame, tolerance_metres: float = 100.0, max_speed_mps: float = 50.0
) -> DataFrame:
    """Find drivers whose consecutive sightings imply an impossible speed, and report each one's largest jump."""
    positions = (
        driver_points(attempts)
        .select("driver_id", "computed_at", *POINT_COLUMNS)
        .distinct()
    )
    position_cols = ["computed_at", *POINT_COLUMNS]
    with_previous = with_bounded_window_columns(
        number_rows(positions, ["driver_id"], position_cols),
        ["driver_id"],
        lambda window: {"previous": F.lag(F.struct(*position_cols)).over(window)},
        before=1,
    )
    distance = haversine_metres(
        "previous.longitude", "previous.latitude", *POINT_COLUMNS
    )
    max_distance = tolerance_metres + max_speed_mps * F.try_subtract(
        "computed_at", "previous.computed_at"
    )
    return (
        with_previous.withColumn("jump", F.when(distance > max_distance, distance))
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("n_sightings"),
            F.count("jump").alias("n_jumps"),
            F.min(F.when(F.col("jump").isNotNull(), F.col("computed_at"))).alias(
                "first_jump_at"
            ),
            F.max("jump").alias("max_metres"),
        )
        .filter(F.col("n_jumps") > 0)
    )


def retention(attempts: DataFrame) -> DataFrame:
    """Compute nightly driver retention by cohort (first active night, and whether the driver matched that night)."""
    activity = attempts.groupBy("driver_id", night()).agg(
        F.max("is_match").alias("is_match")
    )
    window = Window.partitionBy("driver_id").orderBy("night")
    cohort_cols = {
        "first_night": F.first("night").over(window),
        "first_matched": F.first("is_match").over(window),
    }
    cohort_size = F.max("n_active").over(Window.partitionBy(*cohort_cols))
    return (
        activity.withColumns(cohort_cols)
        .groupBy(*cohort_cols, "night")
        .agg(F.count("*").alias("n_active"))
        .select(*cohort_cols, "night", cohort_size.alias("cohort_size"), "n_active")
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )


def match_concentration(attempts: DataFrame) -> DataFrame:
    """Compute the top decile's share of rides and the Gini coefficient of rides per driver for each night.

    Both are derived from the histogram of ride counts. In the sum of pairwise differences, each count is
    added once per driver with fewer rides and subtracted once per driver with more.
    """
    n_rides = F.count_distinct(F.when(F.col("is_match"), F.col("request_id")))
    histogram = (
        attempts.groupBy(night(), "driver_id")
        .agg(n_rides.alias("rides"))
        .groupBy("night", "rides")
        .agg(F.count("*").alias("n"))
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY night) AS everyone",
            "sum(n) OVER (PARTITION BY night ORDER BY rides DESC) - n AS above",
        )
        .selectExpr(
            "*",
            "everyone - above - n AS below",
            "least(n, greatest(0, (everyone + 9) DIV 10 - above)) AS in_top_tenth",
        )
    )
    return histogram.groupBy("night").agg(
        F.expr("sum(n) AS n_drivers"),
        F.expr("sum(if(rides = 0, n, 0)) AS n_without"),
        F.expr("sum(n * rides) AS n_rides"),
        F.expr(
            "try_divide(sum(in_top_tenth * rides), sum(n * rides)) AS top_tenth_share"
        ),
        F.expr(
            "try_divide(sum(double(n * rides) * (below - above)), double(sum(n)) * sum(n * rides)) AS gini"
        ),
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: int = SESSION_GAP
) -> DataFrame:
    """Merge each key's intervals (`start_at` to `end_at`) that are at most `max_gap` apart, summing their ticks."""
    window = Window.partitionBy(*keys).orderBy("start_at", "end_at")
    previous_max_end = F.max("end_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        F.try_subtract("start_at", previous_max_end) <= max_gap
    ).eqNullSafe(True)
    return (
        intervals.withColumn("opens", ~is_same_session)
        .withColumn("session", F.count_if("opens").over(window))
        .groupBy(*keys, "session")
        .agg(
            F.min("start_at").alias("start_at"),
            F.max("end_at").alias("end_at"),
            F.sum("n_ticks").alias("n_ticks"),
            F.sum("n_matched_ticks").alias("n_matched_ticks"),
        )
        .drop("session")
    )
