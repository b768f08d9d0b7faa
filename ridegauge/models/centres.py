"""Find demand centres with k-means clustering."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.functions.grids import square_cell
from ridegauge.operators.attempts import POINT_COLUMNS
from ridegauge.sources.scratch import materialize, materialize_with_metrics

_SEED_ZOOM = 11
_SCHEMA = "centre_no int, longitude double, latitude double, n_pickups bigint"

_Centre = tuple[float, float]


def demand_centres(
    pickups: DataFrame, k: int = 12, tolerance: float = 0.0002, seed: int = 7
) -> DataFrame:
    """Return `k` distinct cluster centres with their pickup counts, or one per location if there are fewer than `k`.

    The initial fit runs on pickup counts per fine grid cell, so its input size is bounded by the map extent.
    Lloyd iterations over all locations then continue until no cluster is empty and each centre is within `tolerance`
    degrees of the mean of its pickups. Every iteration reduces the squared error, so the loop terminates.
    """
    locations, metrics = materialize_with_metrics(
        pickups.groupBy(*POINT_COLUMNS).agg(F.count("*").alias("weight")),
        places="count(*)",
    )
    k = min(k, metrics.places)
    if k == 0:
        return pickups.sparkSession.createDataFrame([], _SCHEMA)
    centres = _fit_initial_centres(locations, k, tolerance / 4, seed)
    while True:
        centres = sorted(set(centres))
        assigned = _assign_nearest_centre(locations, centres)
        clusters = materialize(_weighted_means(assigned, "centre"))
        means = {
            row.centre.centre_no: (row.longitude, row.latitude)
            for row in clusters.collect()
        }
        if len(means) == k and all(
            math.dist(centres[centre_no - 1], mean) <= tolerance
            for centre_no, mean in means.items()
        ):
            return clusters.select("centre.*", F.col("weight").alias("n_pickups"))
        farthest_points = (
            assigned.orderBy(F.desc("error"), *POINT_COLUMNS)
            .select(*POINT_COLUMNS)
            .limit(k - len(means))
        )
        centres = [*means.values(), *map(tuple, farthest_points.collect())]


def _fit_initial_centres(
    locations: DataFrame, k: int, tolerance: float, seed: int
) -> list[_Centre]:
    cells = materialize(_weighted_means(locations, *square_cell(_SEED_ZOOM)))
    kmeans = KMeans(
        k=max(k, 2),
        weightCol="weight",
        tol=tolerance,
        maxIter=100,
        seed=seed,
        solver="row",
    )
    model = kmeans.fit(
        cells.withColumn("features", array_to_vector(F.array(*POINT_COLUMNS)))
    )
    return [(float(x), float(y)) for x, y in model.clusterCenters()[:k]]


def _assign_nearest_centre(locations: DataFrame, centres: list[_Centre]) -> DataFrame:
    candidates_sql = ", ".join(
        f"""struct(pow(longitude - {x!r}D, 2) + pow(latitude - {y!r}D, 2) AS error,
                   struct({centre_no} AS centre_no, {x!r}D AS longitude, {y!r}D AS latitude) AS centre)"""
        for centre_no, (x, y) in enumerate(centres, 1)
    )
    return locations.selectExpr(
        "*", f"array_min(array({candidates_sql})) AS nearest"
    ).select(*locations.columns, "nearest.*")


def _weighted_means(locations: DataFrame, *keys: Column | str) -> DataFrame:
    means = [
        (F.sum(F.col(axis) * F.col("weight")) / F.sum("weight")).alias(axis)
        for axis in POINT_COLUMNS
    ]
    return locations.groupBy(*keys).agg(*means, F.sum("weight").alias("weight"))
