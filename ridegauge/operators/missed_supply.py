"""Find the free drivers that were near a request when it was abandoned.

In sparse areas, each abandoned request is joined directly to nearby driver sightings. In a dense area, such
as outside a stadium, that would approach a cross join. Dense areas are therefore searched hierarchically,
from large boxes to small ones. A driver within range of an entire box is counted once for that box. Only
sightings near the radius boundary and nearest-neighbour candidates are passed on to its child boxes.
"""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.functions import sphere
from ridegauge.operators.attempts import POINT_COLUMNS, driver_points
from ridegauge.operators.joins import join_aggregate
from ridegauge.operators.proximity import (
    DISTANCE_TOLERANCE,
    box_key,
    aggregate_boxes,
    pair_distance_metres,
    join_within_distance,
)
from ridegauge.operators.requests import find_unserved_requests
from ridegauge.sources.scratch import materialize

DENSE_SEARCH_THRESHOLD = 200

# Requests abandoned at the same time and location share one search.
_SEARCH_KEYS = ("last_at", *POINT_COLUMNS)
_DRIVER_POINT_COLUMNS = ("car_longitude", "car_latitude")
# Box side length at each level, as a fraction of the search radius.
_BOX_SIDE_RATIOS = (1 / 2, 1 / 16, 1 / 128)


def find_missed_supply(
    attempts: DataFrame,
    radius_metres: float = 500.0,
    window_seconds: int = 60,
    crowded: int = DENSE_SEARCH_THRESHOLD,
) -> DataFrame:
    """Count free drivers seen within `radius_metres` and `window_seconds` of each unserved request's last attempt."""
    requests = materialize(
        find_unserved_requests(attempts, "last").withColumnRenamed(
            "computed_at", "last_at"
        )
    )
    sightings = _get_free_driver_sightings(attempts)
    searches = requests.select(*_SEARCH_KEYS).distinct().withColumns(sphere.position())
    searches = searches.withColumn(
        "crowd", box_key("last_at", radius_metres * _BOX_SIDE_RATIOS[0])
    )
    dense_boxes = materialize(
        searches.groupBy("crowd").count().filter(F.col("count") > crowded)
    )

    nearby = _join_nearby_sightings(
        searches.join(dense_boxes, "crowd", "left_anti"),
        sightings,
        radius_metres,
        window_seconds,
    )
    if not dense_boxes.isEmpty():
        dense_nearby = _join_nearby_sightings_dense(
            materialize(searches.join(dense_boxes, "crowd", "left_semi")),
            sightings,
            radius_metres,
            window_seconds,
        )
        nearby = nearby.unionByName(dense_nearby, allowMissingColumns=True)
    supply = nearby.groupBy(*_SEARCH_KEYS).agg(
        (F.count_distinct("driver_id") + F.sum("counted")).alias("n_drivers"),
        F.min("metres").alias("nearest_metres"),
    )
    return join_aggregate(requests, supply, _SEARCH_KEYS, "left").select(
        "request_id",
        "last_at",
        F.coalesce("n_drivers", F.lit(0)).alias("n_drivers"),
        "nearest_metres",
    )


def _get_free_driver_sightings(attempts: DataFrame) -> DataFrame:
    points = driver_points(attempts)
    matched = points.filter("is_match").select("driver_id", "computed_at").distinct()
    sightings = points.select("driver_id", "computed_at", *POINT_COLUMNS).distinct()
    return join_aggregate(sightings, matched, matched.columns, "left_anti").withColumns(
        sphere.position()
    )


def _join_nearby_sightings(
    searches: DataFrame, sightings: DataFrame, radius_metres: float, window_seconds: int
) -> DataFrame:
    """Join searches to sightings in range, adding `driver_id`, its location, the distance `metres` and `counted` = 0."""
    slot_seconds = max(2 * window_seconds, 1)
    first_slot = F.floor(
        F.try_subtract("last_at", F.lit(window_seconds)) / slot_seconds
    )
    queries = searches.withColumn(
        "slot", F.explode(F.array(first_slot, first_slot + 1))
    )
    targets = sightings.withColumn("slot", F.floor(F.col("computed_at") / slot_seconds))
    return (
        join_within_distance(queries, targets, "slot", radius_metres)
        .filter(F.abs(F.col("computed_at") - F.col("last_at")) <= window_seconds)
        .select(
            *[f"a.{name}" for name in searches.columns],
            "driver_id",
            *[
                F.col(f"b.{axis}").alias(name)
                for axis, name in zip(POINT_COLUMNS, _DRIVER_POINT_COLUMNS)
            ],
            pair_distance_metres().alias("metres"),
            F.lit(0).cast("long").alias("counted"),
        )
    )


def _join_nearby_sightings_dense(
    searches: DataFrame, sightings: DataFrame, radius_metres: float, window_seconds: int
) -> DataFrame:
    """Like `_join_nearby_sightings`, but pre-aggregate most drivers into `counted` instead of returning their rows."""
    side_lengths = [radius_metres * ratio for ratio in _BOX_SIDE_RATIOS]
    distance = sphere.haversine_metres(*POINT_COLUMNS, *_DRIVER_POINT_COLUMNS)
    root_boxes = aggregate_boxes(searches, "last_at", side_lengths[0], side_lengths[0])
    candidates = _prune_sightings(
        _join_nearby_sightings(
            root_boxes, sightings, radius_metres + 2 * side_lengths[0], window_seconds
        ),
        radius_metres,
    )
    for parent_side, side in pairwise(side_lengths):
        child_boxes = aggregate_boxes(searches, "last_at", side, parent_side)
        candidates = _prune_sightings(
            child_boxes.join(candidates, "parent").withColumn("metres", distance),
            radius_metres,
        )
    pairs = searches.withColumn("parent", box_key("last_at", side_lengths[-1])).join(
        candidates, "parent"
    )
    return pairs.withColumn("metres", distance).filter(
        (F.col("metres") <= radius_metres) | (F.col("counted") > 0)
    )


def _prune_sightings(candidates: DataFrame, radius_metres: float) -> DataFrame:
    """Return each box's count of drivers in range of the entire box, and the candidate sightings for its children.

    A sighting retained only as a nearest-neighbour candidate has its `driver_id` set to null.
    """
    candidates = materialize(
        candidates.select(
            "box", "size", "driver_id", *_DRIVER_POINT_COLUMNS, "metres", "counted"
        )
    )
    distance = F.col("metres")
    size = F.col("size") + DISTANCE_TOLERANCE
    fully_in_range = materialize(
        candidates.filter(distance + size <= radius_metres)
        .select("box", "driver_id")
        .dropna()
        .distinct()
    )
    nearest = candidates.groupBy("box").agg(F.min(distance).alias("nearest"))
    remaining_candidates = (
        join_aggregate(
            candidates.filter(distance - size <= radius_metres), nearest, ["box"]
        )
        .join(
            fully_in_range.withColumn("is_sure", F.lit(True)),
            ["box", "driver_id"],
            "left",
        )
        .withColumn("driver_id", F.when(F.col("is_sure").isNull(), F.col("driver_id")))
        .filter(
            F.col("driver_id").isNotNull() | (distance <= F.col("nearest") + 2 * size)
        )
        .select("box", "driver_id", *_DRIVER_POINT_COLUMNS, "counted")
        .distinct()
    )
    partial_counts = (
        candidates.filter("counted > 0")
        .select("box", "counted")
        .union(fully_in_range.selectExpr("box", "1L"))
    )
    box_counts = partial_counts.groupBy("box").agg(F.sum("counted").alias("counted"))
    return remaining_candidates.unionByName(
        box_counts, allowMissingColumns=True
    ).withColumnRenamed("box", "parent")
