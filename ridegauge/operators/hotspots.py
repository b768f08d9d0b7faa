"""Density-based clustering of unserved requests (DBSCAN; Ester, Kriegel, Sander and Xu, 1996).

Space is divided into cubes small enough that all points in a cube are neighbours, so a cube's core points
form a single graph node. Points in a dense cube are core without a neighbour count and are never paired
with each other. Neighbours are enumerated only for points in sparse cubes, so the number of pairs grows
linearly rather than quadratically with the number of points.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.functions import sphere
from ridegauge.functions.clock import night
from ridegauge.operators.attempts import POINT_COLUMNS
from ridegauge.operators.components import connected_components
from ridegauge.operators.joins import join_aggregate
from ridegauge.operators.proximity import (
    DISTANCE_TOLERANCE,
    aggregate_boxes,
    find_candidate_pairs,
    pair_distance_metres,
    join_within_distance,
)
from ridegauge.operators.requests import find_unserved_requests
from ridegauge.sources.scratch import materialize

DENSE_PLACE_THRESHOLD = 16

_SUBDIVISION_FACTOR = 4


def find_hotspots(
    attempts: DataFrame,
    radius_metres: float = 400.0,
    min_requests: int = 3,
    crowded: int = DENSE_PLACE_THRESHOLD,
) -> DataFrame:
    """Assign each unserved request a `role` (core, border or noise) and `hotspot` (its cluster's lowest core request ID).

    A request is core if at least `min_requests` from the same night, including itself, began within `radius_metres`.
    """
    cube_size = sphere.chord_length(radius_metres) / math.sqrt(3) - DISTANCE_TOLERANCE
    requests = materialize(
        find_unserved_requests(attempts, "first").select(
            "request_id", night(), *POINT_COLUMNS
        )
    )
    places = _classify_places(
        requests, radius_metres, cube_size, min_requests, max(crowded, min_requests)
    )
    core_places = _label_core_clusters(
        places.filter("is_core"), radius_metres, cube_size
    )
    border_places = (
        join_within_distance(
            places.filter("NOT is_core"), core_places, "night", radius_metres
        )
        .groupBy("night", *[f"a.{axis}" for axis in POINT_COLUMNS])
        .agg(F.lit("border").alias("role"), F.min("hotspot").alias("hotspot"))
    )
    roles = core_places.select(
        "night", *POINT_COLUMNS, F.lit("core").alias("role"), "hotspot"
    ).unionByName(border_places)
    return requests.join(roles, ["night", *POINT_COLUMNS], "left").select(
        "request_id",
        "night",
        F.coalesce("role", F.lit("noise")).alias("role"),
        "hotspot",
    )


def _classify_places(
    requests: DataFrame,
    radius_metres: float,
    cube_size: float,
    min_requests: int,
    dense_threshold: int,
) -> DataFrame:
    """Return each night's distinct locations, keyed by lowest request ID, with `is_crowded` and `is_core` flags."""
    places = (
        requests.groupBy("night", *POINT_COLUMNS)
        .agg(F.count("*").alias("weight"), F.min("request_id").alias("place"))
        .withColumns(sphere.position())
        .withColumn("node", sphere.cube(cube_size).cast("string"))
    )
    cubes = places.groupBy("night", "node").agg(
        (F.count("*") > dense_threshold).alias("is_crowded")
    )
    places = materialize(join_aggregate(places, cubes, ["night", "node"]))
    neighbours = join_within_distance(
        places.filter("NOT is_crowded"), places, "night", radius_metres
    )
    neighbour_counts = neighbours.groupBy("a.place").agg(
        F.sum("b.weight").alias("n_near")
    )
    is_core = F.col("is_crowded") | (F.col("n_near") >= min_requests)
    return materialize(
        places.join(neighbour_counts, "place", "left")
        .withColumn("is_core", is_core)
        .drop("n_near", "weight")
    )


def _label_core_clusters(
    core_places: DataFrame, radius_metres: float, cube_size: float
) -> DataFrame:
    edges = join_within_distance(
        core_places.filter("NOT is_crowded"), core_places, "night", radius_metres
    ).select(*_edge_columns())
    dense_places = core_places.filter("is_crowded")
    if not dense_places.isEmpty():
        edges = edges.union(_link_dense_cubes(dense_places, radius_metres, cube_size))
    members = core_places.join(
        connected_components(edges, "night"), ["night", "node"], "left"
    )
    members = materialize(
        members.withColumn("component", F.coalesce("component", "node"))
    )
    cluster_labels = members.groupBy("night", "component").agg(
        F.min("place").alias("hotspot")
    )
    return join_aggregate(members, cluster_labels, ["night", "component"])


def _link_dense_cubes(
    places: DataFrame, radius_metres: float, cube_size: float
) -> DataFrame:
    """Return edges between dense cubes that have a pair of points within `radius_metres` of each other.

    A pair of boxes is linked if their representative points are within range, and pruned if their bounds
    are too far apart. Otherwise, both are subdivided and the check is repeated on their child boxes.
    """
    max_chord = sphere.chord_length(radius_metres) + DISTANCE_TOLERANCE
    squared_gap_sql = " + ".join(
        f"pow(greatest(0, a.{axis}_low - b.{axis}_high, b.{axis}_low - a.{axis}_high), 2)"
        for axis in sphere.AXES
    )
    edges = places.select("night", "node", F.col("node").alias("other")).limit(0)
    cubes = aggregate_boxes(places, "night", cube_size, cube_size)
    pairs = find_candidate_pairs(
        cubes, cubes, "night", max_chord + 2 * cube_size
    ).filter("a.node < b.node")
    while True:
        evaluated_pairs = materialize(
            pairs.filter(F.expr(squared_gap_sql) <= max_chord**2).select(
                *_edge_columns(),
                F.col("a.box").alias("node_box"),
                F.col("b.box").alias("other_box"),
                (pair_distance_metres() <= radius_metres).alias("is_linked"),
                (F.col("a.size") + F.col("b.size") > DISTANCE_TOLERANCE).alias(
                    "can_split"
                ),
            )
        )
        new_edges = evaluated_pairs.filter("is_linked").select(*edges.columns)
        edges = edges.union(new_edges)
        unresolved_pairs = (
            evaluated_pairs.filter("can_split")
            .join(new_edges, edges.columns, "left_anti")
            .select("node_box", "other_box")
        )
        if unresolved_pairs.isEmpty():
            return edges
        child_boxes = aggregate_boxes(
            places, "night", cube_size / _SUBDIVISION_FACTOR, cube_size
        )
        pairs = unresolved_pairs.join(
            child_boxes.alias("a"), F.expr("a.parent = node_box")
        )
        pairs = pairs.join(
            child_boxes.drop("night").alias("b"), F.expr("b.parent = other_box")
        )
        cube_size /= _SUBDIVISION_FACTOR


def _edge_columns() -> list[Column]:
    return [
        F.col("night"),
        F.col("a.node").alias("node"),
        F.col("b.node").alias("other"),
    ]
